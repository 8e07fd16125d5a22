-- Rows of newly landed files promoted per delivery, as text, with unreadable numbers left out.
WITH s AS (SELECT filename FROM stg_catalog_names UNION SELECT filename FROM stg_item_categories UNION SELECT filename FROM stg_item_tags UNION SELECT filename FROM stg_item_metrics UNION SELECT filename FROM stg_cohort_families UNION SELECT filename FROM stg_item_families),
files AS (
    SELECT DISTINCT file_path FROM landed_lines
    WHERE ends_with(file_path, '.csv') AND file_path NOT IN (SELECT filename FROM s)
      AND split_part(file_path, '/', 1) IN ('item_names', 'categories', 'tags', 'cohorts', 'item_categories',
                                            'item_tags', 'item_metrics', 'cohort_families', 'item_families')
), l AS (
    SELECT l.file_path, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM landed_lines l JOIN files USING (file_path) WHERE l.line_no > 1 AND l.line <> ''
), b AS (
    SELECT split_part(file_path, '/', 1) AS ds, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS delivery,
           f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4
    FROM l
), w AS (
    SELECT ds AS warehouse, delivery, f1 AS w1, CAST(NULL AS VARCHAR) AS w2, CAST(NULL AS VARCHAR) AS w3
    FROM b WHERE ds IN ('item_names', 'categories', 'tags', 'cohorts')
    UNION ALL SELECT 'item_categories', delivery, f1, f2, NULL FROM b WHERE ds = 'item_categories'
    UNION ALL SELECT 'item_tags', delivery, f1, f2, NULL FROM b WHERE ds = 'item_tags'
    UNION ALL SELECT 'item_metrics', delivery, CAST(CAST(TRY_CAST(trim(f1) AS DECIMAL(38, 0)) AS BIGINT) AS VARCHAR), f2, f3
    FROM b WHERE ds = 'item_metrics' AND (f1 IS NULL OR TRY_CAST(trim(f1) AS DECIMAL(38, 0)) IS NOT NULL)
    UNION ALL SELECT 'cohort_families', delivery, f3, CAST(CAST(f4 AS BIGINT) AS VARCHAR), NULL
    FROM b WHERE ds = 'cohort_families' AND regexp_full_match(coalesce(f4, '0'), '[+-]?[0-9]+')
    UNION ALL SELECT 'item_families', delivery, f1, CAST(CAST(f2 AS BIGINT) AS VARCHAR), NULL
    FROM b WHERE ds = 'item_families' AND regexp_full_match(coalesce(f2, '0'), '[+-]?[0-9]+')
)
SELECT warehouse, w1, w2, w3 FROM (SELECT DISTINCT * FROM w)
