-- Whole UTC seconds holding more than ten attempts.
SELECT date_trunc('second', requested_at) AS second_start, CAST(count(*) AS BIGINT) AS requests
FROM api_responses GROUP BY 1 HAVING count(*) > 10
