-- The ten highest-ranked items by summed metric values, NULL totals first.
WITH counted AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery,
           CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS value, metric, item_name
    FROM stg_item_metrics
), t AS (
    SELECT item_name AS item, CAST(sum(value) AS BIGINT) AS total FROM counted GROUP BY item_name
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS FIRST, item NULLS LAST) AS INTEGER) AS rank_no, * FROM t
)
SELECT rank_no, item, total FROM r WHERE rank_no <= 10
