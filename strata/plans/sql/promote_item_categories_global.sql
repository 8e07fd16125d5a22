-- Warehouse rows of stg_item_categories stored once each over all deliveries.
SELECT DISTINCT item_name, category_name FROM stg_item_categories
