-- Item-tag rows staged after 2026-11-01 00:00 UTC, as insert changes.
SELECT item_name, tag_name, filename, editor, modify_date, 'INSERT' AS action
FROM stg_item_tags WHERE modify_date > TIMESTAMPTZ '2026-11-01 00:00:00+00'
