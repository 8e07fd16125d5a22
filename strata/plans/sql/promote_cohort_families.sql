-- Warehouse rows of stg_cohort_families: repeated rows kept once per delivery, repeats across deliveries kept.
SELECT cohort_name, family_id FROM (SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, cohort_name, CAST(family_id AS BIGINT) AS family_id FROM stg_cohort_families)
