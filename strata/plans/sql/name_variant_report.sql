-- Distinct item names sharing their trimmed, lower-cased, composed form with another name.
WITH n AS (
    SELECT item_name FROM stg_item_categories UNION SELECT item_name FROM stg_item_tags
    UNION SELECT item_name FROM stg_item_metrics UNION SELECT item_name FROM stg_item_families
), m AS (
    SELECT item_name, nfc_normalize(lower(trim(item_name))) AS norm FROM n WHERE item_name IS NOT NULL
), v AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY norm) AS BIGINT) AS variants FROM m
)
SELECT item_name, norm, variants FROM v WHERE variants > 1
