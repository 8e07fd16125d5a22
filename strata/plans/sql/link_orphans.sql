-- Staged link rows per table whose item name is in no staged item list.
WITH known AS (
    SELECT DISTINCT name FROM stg_catalog_names WHERE split_part(filename, '/', 1) = 'item_names' AND name IS NOT NULL
)
    SELECT 'stg_item_categories' AS staging_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT item_name) AS BIGINT) AS orphan_items
    FROM stg_item_categories WHERE item_name IS NOT NULL AND item_name NOT IN (SELECT name FROM known)
UNION ALL
    SELECT 'stg_item_tags' AS staging_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT item_name) AS BIGINT) AS orphan_items
    FROM stg_item_tags WHERE item_name IS NOT NULL AND item_name NOT IN (SELECT name FROM known)
UNION ALL
    SELECT 'stg_item_metrics' AS staging_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT item_name) AS BIGINT) AS orphan_items
    FROM stg_item_metrics WHERE item_name IS NOT NULL AND item_name NOT IN (SELECT name FROM known)
UNION ALL
    SELECT 'stg_item_families' AS staging_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT item_name) AS BIGINT) AS orphan_items
    FROM stg_item_families WHERE item_name IS NOT NULL AND item_name NOT IN (SELECT name FROM known)
