-- Warehouse rows of stg_catalog_names: repeated rows kept once per delivery, repeats across deliveries kept.
SELECT dataset, name FROM (SELECT DISTINCT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, split_part(filename, '/', 1) AS dataset, name FROM stg_catalog_names)
