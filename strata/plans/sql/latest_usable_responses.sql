-- Latest response per URL with status 200 and valid JSON, ties to the larger id.
SELECT request_url, response_id, endpoint, kind, requested_at, body
FROM api_responses
WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY requested_at DESC, response_id DESC) = 1
