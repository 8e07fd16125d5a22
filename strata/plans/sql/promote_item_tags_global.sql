-- Warehouse rows of stg_item_tags stored once each over all deliveries.
SELECT DISTINCT item_name, tag_name FROM stg_item_tags
