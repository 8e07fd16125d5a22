-- Usable listing pages per endpoint and UTC date against the reported count.
WITH u AS (
    SELECT *, CAST(requested_at AS DATE) AS fetch_date FROM api_responses
    WHERE kind = 'list' AND status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body, '$.results') = 'ARRAY'
), pages AS (
    SELECT endpoint, fetch_date, count(*) AS pages, max(CAST(json_extract(body, '$.count') AS BIGINT)) AS reported
    FROM u GROUP BY 1, 2
), names AS (
    SELECT endpoint, fetch_date, count(DISTINCT json_extract_string(e, '$.name')) AS names
    FROM (SELECT endpoint, fetch_date, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e FROM u)
    GROUP BY 1, 2
)
SELECT p.endpoint, p.fetch_date, CAST(p.pages AS BIGINT) AS pages, CAST(coalesce(n.names, 0) AS BIGINT) AS names,
       CAST(p.reported AS BIGINT) AS reported, coalesce(coalesce(n.names, 0) = p.reported, false) AS complete
FROM pages p LEFT JOIN names n USING (endpoint, fetch_date)
