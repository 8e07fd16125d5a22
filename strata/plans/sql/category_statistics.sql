-- Items per category over warehouse rows (distinct per delivery), with neighbour gaps.
WITH counted AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories
), g AS (
    SELECT category_name AS category, count(*) AS n FROM counted GROUP BY category_name
)
SELECT category, CAST(n AS BIGINT) AS n,
       CAST(lead(n) OVER (ORDER BY n, category NULLS LAST) - n AS BIGINT) AS delta_next,
       CAST(n - lag(n) OVER (ORDER BY n, category NULLS LAST) AS BIGINT) AS delta_prev
FROM g
