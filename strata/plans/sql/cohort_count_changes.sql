-- Logged days whose cohort count differs from the previous logged day.
WITH d AS (
    SELECT CAST(requested_at AS DATE) AS check_date, CAST(json_extract(body, '$.count') AS BIGINT) AS cohort_count,
           CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN CAST(json_array_length(body, '$.results') AS BIGINT) END AS listed
    FROM api_responses
    WHERE request_url = 'https://catalog-api.invalid/v2/cohort' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), l AS (
    SELECT check_date, cohort_count, lag(check_date) OVER (ORDER BY check_date) AS previous_date,
           lag(cohort_count) OVER (ORDER BY check_date) AS previous_count
    FROM d
)
SELECT * FROM l WHERE previous_date IS NOT NULL AND cohort_count IS DISTINCT FROM previous_count
