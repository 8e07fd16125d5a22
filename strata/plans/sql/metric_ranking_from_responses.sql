-- Items by the sum of base_stat in their latest usable detail document.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'item' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.stats') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT json_extract_string(body, '$.name') AS item,
                unnest(CAST(json_extract(body, '$.stats') AS JSON[])) AS e FROM d)
SELECT item, CAST(sum(CAST(CAST(json_extract_string(e, '$.base_stat') AS DECIMAL(38, 0)) AS BIGINT)) AS BIGINT) AS total
FROM e GROUP BY item
