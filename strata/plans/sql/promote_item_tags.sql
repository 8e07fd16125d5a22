-- Warehouse rows of stg_item_tags: repeated rows kept once per delivery, repeats across deliveries kept.
SELECT item_name, tag_name FROM (SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, tag_name FROM stg_item_tags)
