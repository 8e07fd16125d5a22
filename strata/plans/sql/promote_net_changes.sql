-- Per five-minute run, the rows that exist after it and did not, or differed, before it.
WITH c AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, changed_at) + INTERVAL 5 MINUTE AS run_at FROM staging_changes WHERE action IN ('INSERT', 'UPDATE', 'DELETE')
), e AS (
    SELECT row_id, run_at, action <> 'DELETE' AS there, dataset, f1, f2, f3, f4 FROM c
    QUALIFY row_number() OVER (PARTITION BY row_id, run_at ORDER BY changed_at DESC, change_id DESC) = 1
), b AS (
    SELECT *, lag(there) OVER w AS was, lag(row(dataset, f1, f2, f3, f4)) OVER w AS old FROM e WINDOW w AS (PARTITION BY row_id ORDER BY run_at)
), i AS (
    SELECT run_at, dataset, nullif(f1, '') AS f1, nullif(f2, '') AS f2, nullif(f3, '') AS f3, nullif(f4, '') AS f4 FROM b
    WHERE there AND (NOT coalesce(was, false) OR row(dataset, f1, f2, f3, f4) IS DISTINCT FROM old)
)
SELECT DISTINCT run_at, dataset AS warehouse, w1, w2, w3 FROM (
    SELECT run_at, dataset, f1 AS w1, NULL AS w2, NULL AS w3 FROM i WHERE dataset IN ('item_names', 'categories', 'tags', 'cohorts')
    UNION ALL SELECT run_at, dataset, f1, f2, NULL FROM i WHERE dataset IN ('item_categories', 'item_tags')
    UNION ALL SELECT run_at, dataset, CAST(CAST(TRY_CAST(trim(f1) AS DECIMAL(38, 0)) AS BIGINT) AS VARCHAR), f2, f3
    FROM i WHERE dataset = 'item_metrics' AND (f1 IS NULL OR TRY_CAST(trim(f1) AS DECIMAL(38, 0)) IS NOT NULL)
    UNION ALL SELECT run_at, dataset, f3, CAST(CAST(f4 AS BIGINT) AS VARCHAR), NULL FROM i WHERE dataset = 'cohort_families' AND regexp_full_match(coalesce(f4, '0'), '[+-]?[0-9]+')
    UNION ALL SELECT run_at, dataset, f1, CAST(CAST(f2 AS BIGINT) AS VARCHAR), NULL FROM i WHERE dataset = 'item_families' AND regexp_full_match(coalesce(f2, '0'), '[+-]?[0-9]+'))
