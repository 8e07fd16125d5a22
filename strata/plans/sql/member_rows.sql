-- Every member of usable category, tag and cohort pages with its position and parent.
WITH d AS (
    SELECT *, CASE endpoint WHEN 'category' THEN '$.members' WHEN 'tag' THEN '$.learned_by' ELSE '$.families' END AS path
    FROM api_responses WHERE kind = 'detail' AND endpoint IN ('category', 'tag', 'cohort')
), u AS (
    SELECT * FROM d WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, path) = 'ARRAY'
), e AS (
    SELECT response_id, endpoint, CAST(json_extract(body, '$.id') AS BIGINT) AS parent_id,
           json_extract_string(body, '$.name') AS parent_name,
           generate_subscripts(CAST(json_extract(body, path) AS JSON[]), 1) - 1 AS element_index,
           unnest(CAST(json_extract(body, path) AS JSON[])) AS e
    FROM u
)
SELECT response_id, CAST(element_index AS INTEGER) AS element_index, endpoint, parent_id, parent_name,
       CASE WHEN endpoint = 'category' THEN json_extract_string(e, '$.item.name') ELSE json_extract_string(e, '$.name') END AS member_name,
       CASE WHEN endpoint = 'category' THEN json_extract_string(e, '$.item.url') ELSE json_extract_string(e, '$.url') END AS member_url
FROM e
