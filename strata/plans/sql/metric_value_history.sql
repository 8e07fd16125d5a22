-- Periods of equal metric values per item and metric, in order of load time.
WITH loads AS (
    SELECT item_name AS item, metric, modify_date,
           max(CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT)) AS value
    FROM stg_item_metrics GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(value) OVER w IS DISTINCT FROM value AS starts
    FROM loads WINDOW w AS (PARTITION BY item, metric ORDER BY modify_date)
)
SELECT item, metric, value, modify_date AS valid_from,
       lead(modify_date) OVER (PARTITION BY item, metric ORDER BY modify_date) AS valid_to
FROM marked WHERE starts
