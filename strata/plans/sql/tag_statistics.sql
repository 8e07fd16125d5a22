-- Items per tag over warehouse rows (distinct per delivery), with neighbour gaps.
WITH counted AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, tag_name FROM stg_item_tags
), g AS (
    SELECT tag_name AS tag, count(*) AS n FROM counted GROUP BY tag_name
)
SELECT tag, CAST(n AS BIGINT) AS n,
       CAST(lead(n) OVER (ORDER BY n, tag NULLS LAST) - n AS BIGINT) AS delta_next,
       CAST(n - lag(n) OVER (ORDER BY n, tag NULLS LAST) AS BIGINT) AS delta_prev
FROM g
