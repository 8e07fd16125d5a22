-- Item-family pairs of family documents and of item documents, all dates, with those only items name.
WITH d AS (
    SELECT request_url, endpoint, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses
    WHERE kind = 'detail' AND status = 200 AND endpoint IN ('item', 'family')
), f AS (
    SELECT json_extract_string(unnest(CAST(json_extract(doc, '$.varieties') AS JSON[])), '$.item.name') AS item, request_url AS url, true AS fam
    FROM d WHERE endpoint = 'family' AND json_type(doc, '$.varieties') = 'ARRAY'
), p AS (
    SELECT item, TRY_CAST(regexp_extract(url, '/([+-]?[0-9]+)/[^/]*$', 1) AS BIGINT) AS family_id, fam FROM (
        FROM f UNION ALL SELECT json_extract_string(doc, '$.name'), json_extract_string(doc, '$.family.url'), false
        FROM d WHERE endpoint = 'item' AND json_type(doc) = 'OBJECT')
), g AS (
    SELECT item, family_id, bool_or(fam) AS in_family, bool_or(NOT fam) AS in_item FROM p
    WHERE item IS NOT NULL AND family_id IS NOT NULL GROUP BY item, family_id
)
SELECT *, NOT bool_or(in_family) OVER (PARTITION BY item) AS recovered FROM g
