-- The four marts over staged rows and newly landed files, one row per mart cell.
WITH s AS (SELECT filename FROM stg_catalog_names UNION SELECT filename FROM stg_item_categories UNION SELECT filename FROM stg_item_tags UNION SELECT filename FROM stg_item_metrics UNION SELECT filename FROM stg_cohort_families UNION SELECT filename FROM stg_item_families),
l AS (
    SELECT split_part(file_path, '/', 1) AS ds, 'new' || regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS delivery,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM (SELECT DISTINCT file_path, line_no, line FROM landed_lines)
    WHERE ends_with(file_path, '.csv') AND file_path NOT IN (SELECT filename FROM s) AND line_no > 1 AND line <> ''
), staged AS (
    SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, * FROM (
        SELECT 'item_categories' AS ds, filename, item_name AS w1, category_name AS w2, NULL AS w3 FROM stg_item_categories
        UNION ALL SELECT 'item_tags', filename, item_name, tag_name, NULL FROM stg_item_tags
        UNION ALL SELECT 'item_metrics', filename, CAST(CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS VARCHAR), metric, item_name FROM stg_item_metrics
        UNION ALL SELECT 'cohort_families', filename, cohort_name, CAST(family_id AS VARCHAR), NULL FROM stg_cohort_families
        UNION ALL SELECT 'item_families', filename, item_name, CAST(family_id AS VARCHAR), NULL FROM stg_item_families)
), w AS (
    SELECT DISTINCT ds, delivery, w1, w2, w3 FROM (
        SELECT ds, delivery, w1, w2, w3 FROM staged
        UNION ALL SELECT ds, delivery, f[1], f[2], NULL FROM l WHERE ds IN ('item_categories', 'item_tags')
        UNION ALL SELECT ds, delivery, CAST(CAST(TRY_CAST(trim(f[1]) AS DECIMAL(38, 0)) AS BIGINT) AS VARCHAR), f[2], f[3]
        FROM l WHERE ds = 'item_metrics' AND (f[1] IS NULL OR TRY_CAST(trim(f[1]) AS DECIMAL(38, 0)) IS NOT NULL)
        UNION ALL SELECT ds, delivery, f[3], CAST(CAST(f[4] AS BIGINT) AS VARCHAR), NULL
        FROM l WHERE ds = 'cohort_families' AND regexp_full_match(coalesce(f[4], '0'), '[+-]?[0-9]+')
        UNION ALL SELECT ds, delivery, f[1], CAST(CAST(f[2] AS BIGINT) AS VARCHAR), NULL
        FROM l WHERE ds = 'item_families' AND regexp_full_match(coalesce(f[2], '0'), '[+-]?[0-9]+'))
), counts AS (
    SELECT CASE ds WHEN 'item_tags' THEN 'tag_statistics' ELSE 'category_statistics' END AS mart, w2 AS row_key, count(*) AS n
    FROM w WHERE ds IN ('item_categories', 'item_tags') GROUP BY ALL
), gaps AS (
    SELECT *, lead(n) OVER o - n AS delta_next, n - lag(n) OVER o AS delta_prev
    FROM counts WINDOW o AS (PARTITION BY mart ORDER BY n, row_key ASC NULLS LAST)
), matrix AS (
    SELECT c.w2 AS row_key, h.w1 AS cohort FROM w c
    JOIN w i ON i.ds = 'item_families' AND i.w1 = c.w1
    JOIN w h ON h.ds = 'cohort_families' AND h.w2 = i.w2 WHERE c.ds = 'item_categories'
), labels AS (
    SELECT * FROM (VALUES ('cohort-i', 'I'), ('cohort-ii', 'II'), ('cohort-iii', 'III'), ('cohort-iv', 'IV'), ('cohort-v', 'V'), ('cohort-vi', 'VI'), ('cohort-vii', 'VII'), ('cohort-viii', 'VIII')) AS v (cohort, label)
)
SELECT mart, row_key, 'n' AS measure, CAST(n AS BIGINT) AS value FROM gaps
UNION ALL SELECT mart, row_key, 'delta_next', CAST(delta_next AS BIGINT) FROM gaps
UNION ALL SELECT mart, row_key, 'delta_prev', CAST(delta_prev AS BIGINT) FROM gaps
UNION ALL SELECT 'metric_ranking', w3, 'total', CAST(sum(CAST(w1 AS BIGINT)) AS BIGINT) FROM w WHERE ds = 'item_metrics' GROUP BY w3
UNION ALL SELECT 'category_cohort_matrix', row_key, label, CAST(count(*) FILTER (matrix.cohort = labels.cohort) AS BIGINT)
FROM matrix CROSS JOIN labels GROUP BY row_key, label
