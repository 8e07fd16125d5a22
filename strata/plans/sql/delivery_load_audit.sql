-- Every staged file with rows, distinct rows, loading users, load time and a late flag.
WITH a AS (
    SELECT 'stg_catalog_names' AS staging_table, filename, split_part(filename, '/', 1) AS dataset,
           TRY_CAST(regexp_extract(split_part(filename, '/', 2), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (name, url)) AS BIGINT) AS distinct_rows,
           list_sort(list_distinct(list(editor))) AS editors, min(modify_date) AS loaded_at
    FROM stg_catalog_names GROUP BY filename
    UNION ALL
    SELECT 'stg_item_categories' AS staging_table, filename, split_part(filename, '/', 1) AS dataset,
           TRY_CAST(regexp_extract(split_part(filename, '/', 2), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (item_name, category_name)) AS BIGINT) AS distinct_rows,
           list_sort(list_distinct(list(editor))) AS editors, min(modify_date) AS loaded_at
    FROM stg_item_categories GROUP BY filename
    UNION ALL
    SELECT 'stg_item_tags' AS staging_table, filename, split_part(filename, '/', 1) AS dataset,
           TRY_CAST(regexp_extract(split_part(filename, '/', 2), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (item_name, tag_name)) AS BIGINT) AS distinct_rows,
           list_sort(list_distinct(list(editor))) AS editors, min(modify_date) AS loaded_at
    FROM stg_item_tags GROUP BY filename
    UNION ALL
    SELECT 'stg_item_metrics' AS staging_table, filename, split_part(filename, '/', 1) AS dataset,
           TRY_CAST(regexp_extract(split_part(filename, '/', 2), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (value, metric, item_name)) AS BIGINT) AS distinct_rows,
           list_sort(list_distinct(list(editor))) AS editors, min(modify_date) AS loaded_at
    FROM stg_item_metrics GROUP BY filename
    UNION ALL
    SELECT 'stg_cohort_families' AS staging_table, filename, split_part(filename, '/', 1) AS dataset,
           TRY_CAST(regexp_extract(split_part(filename, '/', 2), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (family_name, family_url, cohort_name, family_id)) AS BIGINT) AS distinct_rows,
           list_sort(list_distinct(list(editor))) AS editors, min(modify_date) AS loaded_at
    FROM stg_cohort_families GROUP BY filename
    UNION ALL
    SELECT 'stg_item_families' AS staging_table, filename, split_part(filename, '/', 1) AS dataset,
           TRY_CAST(regexp_extract(split_part(filename, '/', 2), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (item_name, family_id)) AS BIGINT) AS distinct_rows,
           list_sort(list_distinct(list(editor))) AS editors, min(modify_date) AS loaded_at
    FROM stg_item_families GROUP BY filename
)
SELECT *, (CAST(loaded_at AS DATE) - folder_date) > 2 AS late FROM a
