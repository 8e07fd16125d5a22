-- Joined rows per category and cohort through families; repeats multiply.
WITH ic AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories
), ifm AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, family_id FROM stg_item_families
), cf AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, cohort_name, family_id FROM stg_cohort_families
), j AS (
    SELECT ic.category_name, cf.cohort_name
    FROM ic JOIN ifm ON ic.item_name = ifm.item_name JOIN cf ON ifm.family_id = cf.family_id
)
SELECT category_name AS category, CAST(count(*) FILTER (WHERE cohort_name = 'cohort-i') AS BIGINT) AS "I", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-ii') AS BIGINT) AS "II", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-iii') AS BIGINT) AS "III", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-iv') AS BIGINT) AS "IV", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-v') AS BIGINT) AS "V", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-vi') AS BIGINT) AS "VI", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-vii') AS BIGINT) AS "VII", CAST(count(*) FILTER (WHERE cohort_name = 'cohort-viii') AS BIGINT) AS "VIII"
FROM j GROUP BY category_name
