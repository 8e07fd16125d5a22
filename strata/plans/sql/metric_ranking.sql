-- Items by the sum of metric values; values rounded half away from zero, distinct per delivery.
WITH counted AS (
    SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery,
           CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS value, metric, item_name
    FROM stg_item_metrics
)
SELECT item_name AS item, CAST(sum(value) AS BIGINT) AS total FROM counted GROUP BY item_name
