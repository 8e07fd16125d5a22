-- Each landed file with its dataset, whether it loads, its staging table and data lines.
WITH f AS (
    SELECT file_path, CAST(count(*) FILTER (WHERE line_no > 1 AND line <> '') AS BIGINT) AS data_lines
    FROM landed_lines GROUP BY file_path
), r AS (
    SELECT *, split_part(file_path, '/', 1) AS dataset, CASE split_part(file_path, '/', 1) WHEN 'item_names' THEN 'stg_catalog_names' WHEN 'categories' THEN 'stg_catalog_names' WHEN 'tags' THEN 'stg_catalog_names' WHEN 'cohorts' THEN 'stg_catalog_names' WHEN 'item_categories' THEN 'stg_item_categories' WHEN 'item_tags' THEN 'stg_item_tags' WHEN 'item_metrics' THEN 'stg_item_metrics' WHEN 'cohort_families' THEN 'stg_cohort_families' WHEN 'item_families' THEN 'stg_item_families' END AS t FROM f
)
SELECT file_path, dataset, (ends_with(file_path, '.csv') AND t IS NOT NULL) AS accepted,
       CASE WHEN ends_with(file_path, '.csv') THEN t END AS target, data_lines
FROM r
