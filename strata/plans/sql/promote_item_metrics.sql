-- Warehouse rows of stg_item_metrics: repeated rows kept once per delivery, repeats across deliveries kept.
SELECT value, metric, item_name FROM (SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS value, metric, item_name FROM stg_item_metrics)
