-- Stored answers of one full fetch: listing pages, the resources they name, the families that cohorts name.
WITH r AS (
    SELECT *, split_part(request_url, '?', 1) AS url,
           coalesce(status = 200 AND body IS NOT NULL AND json_valid(body), false) AS ok, CASE WHEN ok THEN body END AS doc
    FROM api_responses
    QUALIFY CAST(requested_at AS DATE) = max(CAST(requested_at AS DATE)) OVER (PARTITION BY request_url)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY requested_at, response_id) AS answer,
           bool_or(ok OR coalesce(status = 404, false)) OVER (PARTITION BY request_url ORDER BY requested_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
    FROM r
), a AS (SELECT * FROM numbered WHERE answer <= 3 AND NOT coalesce(ended, false)),
step1 AS (SELECT DISTINCT request_url FROM api_responses WHERE kind = 'list'),
found1 AS (
    SELECT DISTINCT json_extract_string(unnest(CAST(json_extract(doc, '$.results') AS JSON[])), '$.url') AS url
    FROM a WHERE ok AND request_url IN (FROM step1) AND json_type(doc, '$.results') = 'ARRAY'
), step2 AS (SELECT DISTINCT request_url FROM a WHERE url IN (FROM found1)),
found2 AS (
    SELECT DISTINCT json_extract_string(unnest(CAST(json_extract(doc, '$.families') AS JSON[])), '$.url') AS url
    FROM a WHERE ok AND endpoint = 'cohort' AND request_url IN (FROM step2) AND json_type(doc, '$.families') = 'ARRAY'
), step3 AS (SELECT DISTINCT request_url FROM a WHERE url IN (FROM found2))
SELECT request_url, CAST(answer AS INTEGER) AS attempt, endpoint, kind, status, body, error
FROM a WHERE request_url IN (FROM step1 UNION FROM step2 UNION FROM step3)
