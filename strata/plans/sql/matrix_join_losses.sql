-- Counted item-category rows per category that the matrix leaves out, by reason.
WITH ic AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories
), ifm AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, family_id FROM stg_item_families
), cf AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, cohort_name, family_id FROM stg_cohort_families
), flags AS (
    SELECT ifm.item_name,
           bool_or(cf.family_id IS NOT NULL) AS has_cohort,
           bool_or(coalesce(cf.cohort_name IN ('cohort-i','cohort-ii','cohort-iii','cohort-iv',
                                               'cohort-v','cohort-vi','cohort-vii','cohort-viii'), false)) AS has_listed
    FROM ifm LEFT JOIN cf ON ifm.family_id = cf.family_id
    WHERE ifm.item_name IS NOT NULL
    GROUP BY ifm.item_name
)
SELECT ic.category_name AS category,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE f.item_name IS NULL) AS BIGINT) AS no_family,
       CAST(count(*) FILTER (WHERE f.item_name IS NOT NULL AND NOT f.has_cohort) AS BIGINT) AS no_cohort,
       CAST(count(*) FILTER (WHERE f.has_cohort AND NOT f.has_listed) AS BIGINT) AS unlisted
FROM ic LEFT JOIN flags f ON ic.item_name = f.item_name
GROUP BY ic.category_name
