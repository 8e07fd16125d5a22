-- Staged item names that the catalogue spells differently, with their rows and those the right name has too.
WITH usable AS (
    SELECT kind, body FROM api_responses
    WHERE endpoint = 'item' AND status = 200 AND json_valid(body)
      AND json_type(body, CASE kind WHEN 'list' THEN '$.results' WHEN 'detail' THEN '$.stats' END) = 'ARRAY'
), catalogue AS (
    SELECT body->>'$.name' AS name FROM usable WHERE kind = 'detail' AND body->>'$.name' IS NOT NULL
    UNION SELECT r->>'$.name' FROM (SELECT unnest(CAST(body->'$.results' AS JSON[])) AS r FROM usable WHERE kind = 'list') WHERE r->>'$.name' IS NOT NULL
), spelling AS (
    SELECT nfc_normalize(lower(trim(name))) AS norm, min(name) AS name FROM catalogue GROUP BY 1 HAVING count(*) = 1
), staged AS (
    SELECT 'stg_item_categories' AS staging_table, item_name, category_name AS a, NULL AS b FROM stg_item_categories
    UNION ALL SELECT 'stg_item_tags', item_name, tag_name, NULL FROM stg_item_tags
    UNION ALL SELECT 'stg_item_metrics', item_name, value, metric FROM stg_item_metrics
    UNION ALL SELECT 'stg_item_families', item_name, CAST(family_id AS VARCHAR), NULL FROM stg_item_families
), wrong AS (
    SELECT s.*, p.name AS catalogue_name
    FROM staged s LEFT JOIN spelling p ON p.norm = nfc_normalize(lower(trim(s.item_name)))
    WHERE s.item_name IS NOT NULL AND s.item_name NOT IN (SELECT name FROM catalogue)
), doubles AS (
    SELECT w.staging_table, w.item_name, count(*) AS n
    FROM (SELECT DISTINCT * FROM wrong) w JOIN (SELECT DISTINCT * FROM staged) s
      ON s.staging_table = w.staging_table AND s.item_name = w.catalogue_name
     AND s.a IS NOT DISTINCT FROM w.a AND s.b IS NOT DISTINCT FROM w.b
    GROUP BY 1, 2
)
SELECT staging_table, item_name, catalogue_name, count(*) AS n_rows, coalesce(any_value(d.n), 0) AS doubled
FROM wrong LEFT JOIN doubles d USING (staging_table, item_name)
GROUP BY 1, 2, 3
