-- Listed item URLs without a usable detail fetch on or after the day they were last listed.
WITH listed AS (
    SELECT json_extract_string(e, '$.url') AS url, max(d) AS last_listed FROM (
        SELECT CAST(requested_at AS DATE) AS d, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e
        FROM api_responses
        WHERE endpoint = 'item' AND kind = 'list' AND status = 200 AND body IS NOT NULL AND json_valid(body)
          AND json_type(body, '$.results') = 'ARRAY')
    WHERE json_extract_string(e, '$.url') IS NOT NULL
    GROUP BY 1
), det AS (
    SELECT request_url, CAST(requested_at AS DATE) AS d,
           CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                THEN coalesce(json_type(body, '$.stats') = 'ARRAY', false) ELSE false END AS ok
    FROM api_responses WHERE endpoint = 'item' AND kind = 'detail'
)
SELECT l.url, l.last_listed, CAST(count(det.request_url) AS BIGINT) AS attempts
FROM listed l LEFT JOIN det ON det.request_url = l.url AND det.d >= l.last_listed
GROUP BY l.url, l.last_listed
HAVING NOT coalesce(bool_or(det.ok), false)
