-- Detail documents fetched on two or more days, with how many distinct bodies the days' latest fetches hold.
WITH ok AS (
    SELECT request_url, endpoint, requested_at, response_id, CAST(requested_at AS DATE) AS fetch_date, sha256(body) AS digest
    FROM api_responses
    WHERE kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY request_url, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), u AS (
    SELECT request_url, max(endpoint) AS endpoint, count(*) AS fetch_days, count(DISTINCT digest) AS versions,
           min(fetch_date) AS first_fetch, max(fetch_date) AS last_fetch
    FROM ok GROUP BY request_url
)
SELECT request_url, endpoint, CAST(fetch_days AS BIGINT) AS fetch_days, CAST(versions AS BIGINT) AS versions,
       first_fetch, last_fetch, versions > 1 AS changed
FROM u WHERE fetch_days >= 2
