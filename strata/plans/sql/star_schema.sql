-- Every member of the six dimensions, when it was first loaded and how many distinct links name it.
-- Its key is left out, as it may be any number.
WITH links AS (
    SELECT 'item' AS d1, item_name AS m1, 'category' AS d2, category_name AS m2, modify_date FROM stg_item_categories
    UNION ALL SELECT 'item', item_name, 'tag', tag_name, modify_date FROM stg_item_tags
    UNION ALL SELECT 'item', item_name, 'metric', metric, modify_date FROM stg_item_metrics
    UNION ALL SELECT 'item', item_name, 'family', CAST(family_id AS VARCHAR), modify_date FROM stg_item_families
    UNION ALL SELECT 'cohort', cohort_name, 'family', CAST(family_id AS VARCHAR), modify_date FROM stg_cohort_families
), pairs AS (
    SELECT d1, m1, d2, m2, min(modify_date) AS since FROM links GROUP BY ALL
), uses AS (
    SELECT d1 AS dimension, m1 AS member, since, 1 AS n FROM pairs
    UNION ALL SELECT d2, m2, since, 1 FROM pairs
    UNION ALL
    SELECT CASE split_part(filename, '/', 1) WHEN 'item_names' THEN 'item' WHEN 'categories' THEN 'category' WHEN 'tags' THEN 'tag' WHEN 'cohorts' THEN 'cohort' END,
           name, modify_date, 0
    FROM stg_catalog_names
)
SELECT dimension, member, min(since) AS since, CAST(sum(n) AS BIGINT) AS facts
FROM uses WHERE dimension IS NOT NULL GROUP BY dimension, member
