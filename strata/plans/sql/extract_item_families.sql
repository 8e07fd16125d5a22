-- One row per variety of each counted family document, family id from the request URL.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'family' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.varieties') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT request_url, fetch_date, unnest(CAST(json_extract(body, '$.varieties') AS JSON[])) AS e FROM d)
SELECT json_extract_string(e, '$.item.name') AS item,
       CASE WHEN regexp_full_match(split_part(request_url, '/', len(string_split(request_url, '/')) - 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(request_url, '/', len(string_split(request_url, '/')) - 1) AS BIGINT) END AS family_id,
       fetch_date
FROM e
