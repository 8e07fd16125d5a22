-- Warehouse rows of stg_item_families: repeated rows kept once per delivery, repeats across deliveries kept.
SELECT item_name, family_id FROM (SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, CAST(family_id AS BIGINT) AS family_id FROM stg_item_families)
