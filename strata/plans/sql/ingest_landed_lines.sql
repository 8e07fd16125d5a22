-- Lines of new landed .csv files of known datasets, bound by position; audit columns left out.
WITH s AS (SELECT filename FROM stg_catalog_names UNION SELECT filename FROM stg_item_categories UNION SELECT filename FROM stg_item_tags UNION SELECT filename FROM stg_item_metrics UNION SELECT filename FROM stg_cohort_families UNION SELECT filename FROM stg_item_families),
files AS (
    SELECT DISTINCT file_path FROM landed_lines
    WHERE ends_with(file_path, '.csv') AND (CASE split_part(file_path, '/', 1) WHEN 'item_names' THEN 'stg_catalog_names' WHEN 'categories' THEN 'stg_catalog_names' WHEN 'tags' THEN 'stg_catalog_names' WHEN 'cohorts' THEN 'stg_catalog_names' WHEN 'item_categories' THEN 'stg_item_categories' WHEN 'item_tags' THEN 'stg_item_tags' WHEN 'item_metrics' THEN 'stg_item_metrics' WHEN 'cohort_families' THEN 'stg_cohort_families' WHEN 'item_families' THEN 'stg_item_families' END) IS NOT NULL AND file_path NOT IN (SELECT filename FROM s)
), l AS (
    SELECT l.file_path, l.line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f,
           CASE split_part(l.file_path, '/', 1) WHEN 'item_metrics' THEN 3 WHEN 'cohort_families' THEN 4 ELSE 2 END AS w
    FROM landed_lines l JOIN files USING (file_path) WHERE l.line_no > 1 AND l.line <> ''
)
SELECT CASE split_part(file_path, '/', 1) WHEN 'item_names' THEN 'stg_catalog_names' WHEN 'categories' THEN 'stg_catalog_names'
            WHEN 'tags' THEN 'stg_catalog_names' WHEN 'cohorts' THEN 'stg_catalog_names'
            ELSE 'stg_' || split_part(file_path, '/', 1) END AS target,
       file_path AS filename, line_no,
       CASE WHEN w >= 1 THEN f[1] END AS f1, CASE WHEN w >= 2 THEN f[2] END AS f2,
       CASE WHEN w >= 3 THEN f[3] END AS f3, CASE WHEN w >= 4 THEN f[4] END AS f4
FROM l
