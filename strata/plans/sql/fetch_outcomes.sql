-- Attempts, success and final status per request URL and UTC date.
WITH r AS (SELECT *, CAST(requested_at AS DATE) AS request_date FROM api_responses),
last AS (
    SELECT request_url, request_date, status AS final_status FROM r
    QUALIFY row_number() OVER (PARTITION BY request_url, request_date ORDER BY requested_at DESC, response_id DESC) = 1
), agg AS (
    SELECT request_url, request_date, max(endpoint) AS endpoint, count(*) AS attempts,
           bool_or(coalesce(status = 200, false)) AS succeeded,
           min(requested_at) AS first_at, max(requested_at) AS last_at
    FROM r GROUP BY request_url, request_date
)
SELECT a.request_url, a.request_date, a.endpoint, CAST(a.attempts AS BIGINT) AS attempts, a.succeeded,
       CAST(l.final_status AS INTEGER) AS final_status, a.first_at, a.last_at,
       (a.attempts >= 3 AND NOT a.succeeded) AS exhausted
FROM agg a JOIN last l USING (request_url, request_date)
