-- Warehouse rows of stg_item_metrics stored once each over all deliveries.
SELECT DISTINCT CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS value, metric, item_name FROM stg_item_metrics
