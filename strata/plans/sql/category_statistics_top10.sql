-- The ten first categories of the category statistics in display order.
WITH counted AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories
), g AS (
    SELECT category_name AS category, count(*) AS n FROM counted GROUP BY category_name
), s AS (
    SELECT category, n,
           lead(n) OVER (ORDER BY n, category NULLS LAST) - n AS delta_next,
           n - lag(n) OVER (ORDER BY n, category NULLS LAST) AS delta_prev
    FROM g
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, category NULLS LAST) AS INTEGER) AS rank_no, * FROM s
)
SELECT rank_no, category, CAST(n AS BIGINT) AS n, CAST(delta_next AS BIGINT) AS delta_next,
       CAST(delta_prev AS BIGINT) AS delta_prev
FROM r WHERE rank_no <= 10
