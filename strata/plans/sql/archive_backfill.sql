-- Data lines of archived files, their fields found by header name; files that lack a name are left out.
WITH wanted (ds, target, names) AS (VALUES
    ('item_names', 'stg_catalog_names', ['name', 'url']), ('categories', 'stg_catalog_names', ['name', 'url']),
    ('tags', 'stg_catalog_names', ['name', 'url']), ('cohorts', 'stg_catalog_names', ['name', 'url']),
    ('item_categories', 'stg_item_categories', ['item', 'category']), ('item_tags', 'stg_item_tags', ['item', 'tag']),
    ('item_metrics', 'stg_item_metrics', ['base_stat', 'stat.name', 'item']),
    ('cohort_families', 'stg_cohort_families', ['family_name', 'family_url', 'cohort', 'family_id']),
    ('item_families', 'stg_item_families', ['item', 'family_id'])
), l AS (
    SELECT file_path, line_no, line, split_part(file_path, '/', 1) AS ds,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM archive_lines
), h AS (
    SELECT file_path, target, list_transform(names, lambda n: list_position(f, n)) AS p
    FROM l JOIN wanted USING (ds) WHERE line_no = 1 AND len(list_filter(names, lambda n: NOT coalesce(list_contains(f, n), false))) = 0
)
SELECT target, file_path AS filename, line_no, f[p[1]] AS f1, f[p[2]] AS f2, f[p[3]] AS f3, f[p[4]] AS f4
FROM l JOIN h USING (file_path) WHERE line_no > 1 AND line <> ''
