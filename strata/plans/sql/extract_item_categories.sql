-- One row per member of each counted category member page.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'category' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.members') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT json_extract_string(body, '$.name') AS category, fetch_date,
                unnest(CAST(json_extract(body, '$.members') AS JSON[])) AS e FROM d)
SELECT json_extract_string(e, '$.item.name') AS item, category, fetch_date FROM e
