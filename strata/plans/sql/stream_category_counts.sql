-- Distinct non-NULL items per category over all staged rows; categories with only NULL items count 0.
SELECT category_name AS category, CAST(count(DISTINCT item_name) AS BIGINT) AS n
FROM stg_item_categories GROUP BY category_name
