-- Distinct extracted and staged rows per dataset and date, compared as text with NULL equal to NULL.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS folder_date, json_extract_string(body, '$.name') AS doc FROM (
        SELECT *, CASE WHEN kind = 'list' THEN '$.results' ELSE CASE endpoint WHEN 'item' THEN '$.stats' WHEN 'category' THEN '$.members'
                  WHEN 'tag' THEN '$.learned_by' WHEN 'cohort' THEN '$.families' WHEN 'family' THEN '$.varieties' END END AS path
        FROM api_responses WHERE request_url <> 'https://catalog-api.invalid/v2/cohort' AND status = 200 AND body IS NOT NULL AND json_valid(body))
    WHERE json_type(body, path) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url, kind, endpoint, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT kind, endpoint, request_url, folder_date, doc, unnest(CAST(json_extract(body, path) AS JSON[])) AS e FROM d),
x AS (
    SELECT CASE WHEN kind = 'list' THEN CASE endpoint WHEN 'item' THEN 'item_names' WHEN 'category' THEN 'categories' WHEN 'tag' THEN 'tags' WHEN 'cohort' THEN 'cohorts' END
                ELSE CASE endpoint WHEN 'item' THEN 'item_metrics' WHEN 'category' THEN 'item_categories' WHEN 'tag' THEN 'item_tags' WHEN 'cohort' THEN 'cohort_families' WHEN 'family' THEN 'item_families' END END AS dataset,
           folder_date,
           CASE WHEN kind = 'detail' AND endpoint = 'item' THEN CAST(CAST(CAST(json_extract_string(e, '$.base_stat') AS DECIMAL(38, 0)) AS BIGINT) AS VARCHAR)
                WHEN kind = 'detail' AND endpoint IN ('category', 'family') THEN json_extract_string(e, '$.item.name') ELSE json_extract_string(e, '$.name') END AS f1,
           CASE WHEN kind = 'list' OR endpoint = 'cohort' THEN json_extract_string(e, '$.url') WHEN endpoint = 'item' THEN json_extract_string(e, '$.stat.name')
                WHEN endpoint = 'family' THEN regexp_extract(request_url, '/([0-9]+)/[^/]*$', 1) ELSE doc END AS f2,
           CASE WHEN kind = 'detail' AND endpoint IN ('item', 'cohort') THEN doc END AS f3,
           CASE WHEN kind = 'detail' AND endpoint = 'cohort' THEN regexp_extract(json_extract_string(e, '$.url'), '/([0-9]+)/[^/]*$', 1) END AS f4
    FROM e
), s AS (
    SELECT split_part(filename, '/', 1) AS dataset, TRY_CAST(split_part(filename, '/', 2) AS DATE) AS folder_date, f1, f2, f3, f4 FROM (
        SELECT filename, name AS f1, url AS f2, NULL AS f3, NULL AS f4 FROM stg_catalog_names
        UNION ALL SELECT filename, item_name, category_name, NULL, NULL FROM stg_item_categories
        UNION ALL SELECT filename, item_name, tag_name, NULL, NULL FROM stg_item_tags
        UNION ALL SELECT filename, CAST(CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS VARCHAR), metric, item_name, NULL FROM stg_item_metrics
        UNION ALL SELECT filename, family_name, family_url, cohort_name, CAST(family_id AS VARCHAR) FROM stg_cohort_families
        UNION ALL SELECT filename, item_name, CAST(family_id AS VARCHAR), NULL, NULL FROM stg_item_families)
), r AS (
    SELECT dataset, folder_date, nullif(f1, '') AS f1, nullif(f2, '') AS f2, nullif(f3, '') AS f3, nullif(f4, '') AS f4, bool_or(side = 'x') AS x, bool_or(side = 's') AS s
    FROM (SELECT *, 'x' AS side FROM x UNION ALL SELECT *, 's' FROM s) GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT dataset, folder_date, count(*) FILTER (x) AS extracted, count(*) FILTER (s) AS staged,
       count(*) FILTER (x AND NOT s) AS missing, count(*) FILTER (s AND NOT x) AS unexpected
FROM r GROUP BY dataset, folder_date
