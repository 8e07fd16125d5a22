-- Items per category with neighbour gaps from the latest usable category member pages.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'category' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.members') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT json_extract_string(body, '$.name') AS category,
                unnest(CAST(json_extract(body, '$.members') AS JSON[])) AS e FROM d),
g AS (SELECT category, count(*) AS n FROM e GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS n,
       CAST(lead(n) OVER (ORDER BY n, category NULLS LAST) - n AS BIGINT) AS delta_next,
       CAST(n - lag(n) OVER (ORDER BY n, category NULLS LAST) AS BIGINT) AS delta_prev
FROM g
