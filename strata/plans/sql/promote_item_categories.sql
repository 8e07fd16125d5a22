-- Warehouse rows of stg_item_categories: repeated rows kept once per delivery, repeats across deliveries kept.
SELECT item_name, category_name FROM (SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories)
