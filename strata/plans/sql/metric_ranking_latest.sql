-- Items by the sum of the latest delivered value per metric (largest value on ties).
WITH typed AS (
    SELECT item_name, metric, modify_date,
           CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS value
    FROM stg_item_metrics
), latest AS (
    SELECT item_name, metric, max(modify_date) AS md FROM typed GROUP BY item_name, metric
), cur AS (
    SELECT t.item_name, t.metric, max(t.value) AS value
    FROM typed t JOIN latest l
      ON t.item_name IS NOT DISTINCT FROM l.item_name AND t.metric IS NOT DISTINCT FROM l.metric
     AND t.modify_date = l.md
    GROUP BY t.item_name, t.metric
)
SELECT item_name AS item, CAST(sum(value) AS BIGINT) AS total, CAST(count(value) AS BIGINT) AS metrics
FROM cur GROUP BY item_name
