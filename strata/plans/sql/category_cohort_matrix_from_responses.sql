-- Category by cohort joined rows from the latest usable category, family and cohort documents.
WITH cd AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'category' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.members') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY requested_at DESC, response_id DESC) = 1
), fd AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'family' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.varieties') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY requested_at DESC, response_id DESC) = 1
), hd AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE endpoint = 'cohort' AND kind = 'detail' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.families') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY requested_at DESC, response_id DESC) = 1
), ic AS (
    SELECT json_extract_string(e, '$.item.name') AS item, category FROM (
        SELECT json_extract_string(body, '$.name') AS category, unnest(CAST(json_extract(body, '$.members') AS JSON[])) AS e FROM cd)
), ifm AS (
    SELECT json_extract_string(e, '$.item.name') AS item,
           TRY_CAST(split_part(request_url, '/', len(string_split(request_url, '/')) - 1) AS BIGINT) AS family_id FROM (
        SELECT request_url, unnest(CAST(json_extract(body, '$.varieties') AS JSON[])) AS e FROM fd)
), cf AS (
    SELECT cohort, TRY_CAST(split_part(u, '/', len(string_split(u, '/')) - 1) AS BIGINT) AS family_id FROM (
        SELECT cohort, json_extract_string(e, '$.url') AS u FROM (
            SELECT json_extract_string(body, '$.name') AS cohort, unnest(CAST(json_extract(body, '$.families') AS JSON[])) AS e FROM hd))
), j AS (
    SELECT ic.category, cf.cohort FROM ic JOIN ifm ON ic.item = ifm.item JOIN cf ON ifm.family_id = cf.family_id
)
SELECT category, CAST(count(*) FILTER (WHERE cohort = 'cohort-i') AS BIGINT) AS "I", CAST(count(*) FILTER (WHERE cohort = 'cohort-ii') AS BIGINT) AS "II", CAST(count(*) FILTER (WHERE cohort = 'cohort-iii') AS BIGINT) AS "III", CAST(count(*) FILTER (WHERE cohort = 'cohort-iv') AS BIGINT) AS "IV", CAST(count(*) FILTER (WHERE cohort = 'cohort-v') AS BIGINT) AS "V", CAST(count(*) FILTER (WHERE cohort = 'cohort-vi') AS BIGINT) AS "VI", CAST(count(*) FILTER (WHERE cohort = 'cohort-vii') AS BIGINT) AS "VII", CAST(count(*) FILTER (WHERE cohort = 'cohort-viii') AS BIGINT) AS "VIII" FROM j GROUP BY category
