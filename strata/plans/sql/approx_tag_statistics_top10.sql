-- The ten most used tags by staged rows, exact counts.
WITH t AS (SELECT tag_name AS tag, count(*) AS n_est FROM stg_item_tags GROUP BY tag_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_est DESC, tag NULLS LAST) AS INTEGER) AS rank_no, * FROM t)
SELECT rank_no, tag, CAST(n_est AS BIGINT) AS n_est FROM r WHERE rank_no <= 10
