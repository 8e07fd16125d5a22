-- Distinct items per category and cohort, each link counted once over all deliveries.
WITH ic AS (
    SELECT DISTINCT item_name, category_name FROM stg_item_categories
), ifm AS (
    SELECT DISTINCT item_name, family_id FROM stg_item_families
), cf AS (
    SELECT DISTINCT cohort_name, family_id FROM stg_cohort_families
), j AS (
    SELECT ic.category_name, cf.cohort_name, ic.item_name
    FROM ic JOIN ifm ON ic.item_name = ifm.item_name JOIN cf ON ifm.family_id = cf.family_id
)
SELECT category_name AS category, CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-i') AS BIGINT) AS "I", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-ii') AS BIGINT) AS "II", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-iii') AS BIGINT) AS "III", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-iv') AS BIGINT) AS "IV", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-v') AS BIGINT) AS "V", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-vi') AS BIGINT) AS "VI", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-vii') AS BIGINT) AS "VII", CAST(count(DISTINCT item_name) FILTER (WHERE cohort_name = 'cohort-viii') AS BIGINT) AS "VIII"
FROM j GROUP BY category_name
