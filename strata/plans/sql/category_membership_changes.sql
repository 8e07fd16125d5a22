-- Items whose category set differs from their previous delivery, with categories added and removed.
WITH r AS (
    SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name, modify_date
    FROM stg_item_categories WHERE item_name IS NOT NULL AND category_name IS NOT NULL
), loaded AS (
    SELECT delivery, min(modify_date) AS loaded_at FROM r GROUP BY delivery
), sets AS (
    SELECT delivery, item_name, list_sort(list_distinct(list(category_name))) AS members FROM r GROUP BY delivery, item_name
), o AS (
    SELECT s.item_name, s.delivery, s.members,
           lag(s.delivery) OVER (PARTITION BY s.item_name ORDER BY l.loaded_at, s.delivery) AS previous_delivery,
           lag(s.members) OVER (PARTITION BY s.item_name ORDER BY l.loaded_at, s.delivery) AS previous_members
    FROM sets s JOIN loaded l USING (delivery)
)
SELECT item_name AS item, delivery, previous_delivery,
       list_sort(list_filter(members, lambda x: NOT list_contains(previous_members, x))) AS added,
       list_sort(list_filter(previous_members, lambda x: NOT list_contains(members, x))) AS removed
FROM o WHERE previous_delivery IS NOT NULL AND members <> previous_members
