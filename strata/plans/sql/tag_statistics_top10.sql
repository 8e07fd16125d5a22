-- The ten most used tags of the tag statistics in display order.
WITH counted AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, tag_name FROM stg_item_tags
), g AS (
    SELECT tag_name AS tag, count(*) AS n FROM counted GROUP BY tag_name
), s AS (
    SELECT tag, n,
           lead(n) OVER (ORDER BY n, tag NULLS LAST) - n AS delta_next,
           n - lag(n) OVER (ORDER BY n, tag NULLS LAST) AS delta_prev
    FROM g
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, tag NULLS LAST) AS INTEGER) AS rank_no, * FROM s
)
SELECT rank_no, tag, CAST(n AS BIGINT) AS n, CAST(delta_next AS BIGINT) AS delta_next,
       CAST(delta_prev AS BIGINT) AS delta_prev
FROM r WHERE rank_no <= 10
