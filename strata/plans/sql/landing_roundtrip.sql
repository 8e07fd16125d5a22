-- Item-category links after a CSV round trip: unchanged, empty strings as NULL.
SELECT nullif(item_name, '') AS item_name, nullif(category_name, '') AS category_name FROM stg_item_categories
