-- Landed files whose exact path was already ingested into a staging table.
WITH f AS (
    SELECT file_path, CAST(count(*) AS BIGINT) AS lines, max(landed_at) AS last_landed FROM landed_lines GROUP BY file_path
), s AS (SELECT filename FROM stg_catalog_names UNION SELECT filename FROM stg_item_categories UNION SELECT filename FROM stg_item_tags UNION SELECT filename FROM stg_item_metrics UNION SELECT filename FROM stg_cohort_families UNION SELECT filename FROM stg_item_families)
SELECT f.file_path, (s.filename IS NOT NULL) AS ingested, NOT ends_with(f.file_path, '.csv') AS stray,
       (s.filename IS NOT NULL) AS removable, f.lines, f.last_landed
FROM f LEFT JOIN s ON s.filename = f.file_path
