-- Data lines of landed .csv files as positional text fields.
WITH l AS (
    SELECT file_path, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM landed_lines WHERE ends_with(file_path, '.csv') AND line_no > 1 AND line <> ''
)
SELECT file_path, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4 FROM l
