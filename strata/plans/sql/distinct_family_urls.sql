-- Each distinct family URL with the family id from its second-to-last piece.
WITH u AS (SELECT DISTINCT family_url FROM stg_cohort_families WHERE family_url IS NOT NULL),
p AS (SELECT family_url, split_part(family_url, '/', len(string_split(family_url, '/')) - 1) AS piece FROM u)
SELECT family_url, CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN TRY_CAST(piece AS BIGINT) END AS family_id FROM p
