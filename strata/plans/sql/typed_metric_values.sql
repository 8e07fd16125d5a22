-- Each distinct metric value text with its whole number and how many rows carry it.
SELECT value, CAST(TRY_CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS number, CAST(count(*) AS BIGINT) AS n_rows
FROM stg_item_metrics GROUP BY value
