-- Names of each counted listing page, one row per result.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE kind = 'list' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT endpoint, fetch_date, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e FROM d)
SELECT CASE endpoint WHEN 'item' THEN 'item_names' WHEN 'category' THEN 'categories' WHEN 'tag' THEN 'tags'
                     WHEN 'cohort' THEN 'cohorts' END AS dataset,
       json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.url') AS url, fetch_date
FROM e
