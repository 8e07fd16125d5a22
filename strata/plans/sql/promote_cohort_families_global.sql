-- Warehouse rows of stg_cohort_families stored once each over all deliveries.
SELECT DISTINCT cohort_name, CAST(family_id AS BIGINT) AS family_id FROM stg_cohort_families
