-- One row per family of each counted cohort member page, family id from the family URL.
WITH d AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'cohort' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.families') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
), e AS (SELECT json_extract_string(body, '$.name') AS cohort, fetch_date,
                unnest(CAST(json_extract(body, '$.families') AS JSON[])) AS e FROM d),
f AS (SELECT json_extract_string(e, '$.name') AS family_name, json_extract_string(e, '$.url') AS family_url,
             cohort, fetch_date FROM e)
SELECT family_name, family_url, cohort,
       CASE WHEN regexp_full_match(split_part(family_url, '/', len(string_split(family_url, '/')) - 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(family_url, '/', len(string_split(family_url, '/')) - 1) AS BIGINT) END AS family_id,
       fetch_date
FROM f
