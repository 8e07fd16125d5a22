-- Distinct rows promoted per delivery and the running total per link table.
WITH r AS (
    SELECT 'stg_item_categories' AS staging_table, d.delivery, d.n_rows, d.n_rows - x.n_distinct AS within_repeats, x.seen_before, d.loaded_at, x.n_distinct AS promoted
    FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, count(*) AS n_rows, min(modify_date) AS loaded_at FROM stg_item_categories GROUP BY 1) d
    JOIN (
        SELECT delivery, count(*) AS n_distinct, count(*) FILTER (WHERE first_at < loaded_at) AS seen_before FROM (
            SELECT r.*, min(r.loaded_at) OVER (PARTITION BY item_name, category_name) AS first_at FROM (
                SELECT DISTINCT s.delivery, item_name, category_name, t.loaded_at
                FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, category_name FROM stg_item_categories) s
                JOIN (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, min(modify_date) AS loaded_at FROM stg_item_categories GROUP BY 1) t USING (delivery)
            ) r
        ) GROUP BY delivery
    ) x USING (delivery)
    UNION ALL
    SELECT 'stg_item_tags' AS staging_table, d.delivery, d.n_rows, d.n_rows - x.n_distinct AS within_repeats, x.seen_before, d.loaded_at, x.n_distinct AS promoted
    FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, count(*) AS n_rows, min(modify_date) AS loaded_at FROM stg_item_tags GROUP BY 1) d
    JOIN (
        SELECT delivery, count(*) AS n_distinct, count(*) FILTER (WHERE first_at < loaded_at) AS seen_before FROM (
            SELECT r.*, min(r.loaded_at) OVER (PARTITION BY item_name, tag_name) AS first_at FROM (
                SELECT DISTINCT s.delivery, item_name, tag_name, t.loaded_at
                FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, tag_name FROM stg_item_tags) s
                JOIN (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, min(modify_date) AS loaded_at FROM stg_item_tags GROUP BY 1) t USING (delivery)
            ) r
        ) GROUP BY delivery
    ) x USING (delivery)
    UNION ALL
    SELECT 'stg_item_metrics' AS staging_table, d.delivery, d.n_rows, d.n_rows - x.n_distinct AS within_repeats, x.seen_before, d.loaded_at, x.n_distinct AS promoted
    FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, count(*) AS n_rows, min(modify_date) AS loaded_at FROM stg_item_metrics GROUP BY 1) d
    JOIN (
        SELECT delivery, count(*) AS n_distinct, count(*) FILTER (WHERE first_at < loaded_at) AS seen_before FROM (
            SELECT r.*, min(r.loaded_at) OVER (PARTITION BY value, metric, item_name) AS first_at FROM (
                SELECT DISTINCT s.delivery, value, metric, item_name, t.loaded_at
                FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, value, metric, item_name FROM stg_item_metrics) s
                JOIN (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, min(modify_date) AS loaded_at FROM stg_item_metrics GROUP BY 1) t USING (delivery)
            ) r
        ) GROUP BY delivery
    ) x USING (delivery)
    UNION ALL
    SELECT 'stg_cohort_families' AS staging_table, d.delivery, d.n_rows, d.n_rows - x.n_distinct AS within_repeats, x.seen_before, d.loaded_at, x.n_distinct AS promoted
    FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, count(*) AS n_rows, min(modify_date) AS loaded_at FROM stg_cohort_families GROUP BY 1) d
    JOIN (
        SELECT delivery, count(*) AS n_distinct, count(*) FILTER (WHERE first_at < loaded_at) AS seen_before FROM (
            SELECT r.*, min(r.loaded_at) OVER (PARTITION BY family_name, family_url, cohort_name, family_id) AS first_at FROM (
                SELECT DISTINCT s.delivery, family_name, family_url, cohort_name, family_id, t.loaded_at
                FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, family_name, family_url, cohort_name, family_id FROM stg_cohort_families) s
                JOIN (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, min(modify_date) AS loaded_at FROM stg_cohort_families GROUP BY 1) t USING (delivery)
            ) r
        ) GROUP BY delivery
    ) x USING (delivery)
    UNION ALL
    SELECT 'stg_item_families' AS staging_table, d.delivery, d.n_rows, d.n_rows - x.n_distinct AS within_repeats, x.seen_before, d.loaded_at, x.n_distinct AS promoted
    FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, count(*) AS n_rows, min(modify_date) AS loaded_at FROM stg_item_families GROUP BY 1) d
    JOIN (
        SELECT delivery, count(*) AS n_distinct, count(*) FILTER (WHERE first_at < loaded_at) AS seen_before FROM (
            SELECT r.*, min(r.loaded_at) OVER (PARTITION BY item_name, family_id) AS first_at FROM (
                SELECT DISTINCT s.delivery, item_name, family_id, t.loaded_at
                FROM (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, item_name, family_id FROM stg_item_families) s
                JOIN (SELECT regexp_extract(filename, '^(.*)/[^/]*$', 1) AS delivery, min(modify_date) AS loaded_at FROM stg_item_families GROUP BY 1) t USING (delivery)
            ) r
        ) GROUP BY delivery
    ) x USING (delivery)
)
SELECT staging_table, delivery, loaded_at, CAST(promoted AS BIGINT) AS promoted,
       CAST(sum(promoted) OVER (PARTITION BY staging_table ORDER BY loaded_at, delivery
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM r
