-- One row per item, with what each staging table says about it.
WITH items AS (
    SELECT item_name AS item FROM stg_item_categories
    UNION SELECT item_name FROM stg_item_tags
    UNION SELECT item_name FROM stg_item_metrics
    UNION SELECT item_name FROM stg_item_families
    UNION SELECT name FROM stg_catalog_names WHERE split_part(filename, '/', 1) = 'item_names'
), typed AS (
    SELECT item_name, metric, modify_date, CAST(CAST(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS value
    FROM stg_item_metrics
), latest AS (
    SELECT item_name, metric, max(value) AS value FROM typed t
    WHERE modify_date = (SELECT max(modify_date) FROM typed u
                         WHERE u.item_name = t.item_name AND u.metric IS NOT DISTINCT FROM t.metric)
    GROUP BY item_name, metric
), totals AS (
    SELECT item_name, CAST(sum(value) AS BIGINT) AS total FROM latest GROUP BY item_name
), families AS (
    SELECT item_name, list_sort(list(DISTINCT family_id)) AS ids FROM stg_item_families
    WHERE family_id IS NOT NULL GROUP BY item_name
), cohorts AS (
    SELECT item_name, list_sort(list(DISTINCT cohort_name)) AS names
    FROM stg_item_families JOIN stg_cohort_families USING (family_id)
    WHERE cohort_name IS NOT NULL GROUP BY item_name
), categories AS (
    SELECT item_name, list_sort(list(DISTINCT category_name)) AS names FROM stg_item_categories
    WHERE category_name IS NOT NULL GROUP BY item_name
), tags AS (
    SELECT item_name, count(DISTINCT tag_name) AS n FROM stg_item_tags GROUP BY item_name
)
SELECT i.item, coalesce(f.ids, []) AS family_ids, coalesce(c.names, []) AS cohorts,
       coalesce(g.names, []) AS categories, coalesce(t.n, 0) AS tags, m.total
FROM items i
LEFT JOIN families f ON f.item_name = i.item LEFT JOIN cohorts c ON c.item_name = i.item
LEFT JOIN categories g ON g.item_name = i.item LEFT JOIN tags t ON t.item_name = i.item
LEFT JOIN totals m ON m.item_name = i.item
WHERE i.item IS NOT NULL
