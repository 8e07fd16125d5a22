-- Category statistics after promoting the deliveries loaded before 2026-11-01 (read 1) and all (read 2).
WITH d AS (
    SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, min(modify_date) AS loaded_at FROM stg_item_categories GROUP BY 1
), w AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories
), r AS (
    SELECT 1 AS read_no, w.* FROM w JOIN d USING (delivery) WHERE d.loaded_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'
    UNION ALL
    SELECT 2 AS read_no, w.* FROM w
), g AS (
    SELECT read_no, category_name AS category, count(*) AS n FROM r GROUP BY read_no, category_name
)
SELECT CAST(read_no AS INTEGER) AS read_no, category, CAST(n AS BIGINT) AS n,
       CAST(lead(n) OVER (PARTITION BY read_no ORDER BY n, category NULLS LAST) - n AS BIGINT) AS delta_next,
       CAST(n - lag(n) OVER (PARTITION BY read_no ORDER BY n, category NULLS LAST) AS BIGINT) AS delta_prev
FROM g
