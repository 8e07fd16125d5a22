-- Warehouse rows of stg_item_families stored once each over all deliveries.
SELECT DISTINCT item_name, CAST(family_id AS BIGINT) AS family_id FROM stg_item_families
