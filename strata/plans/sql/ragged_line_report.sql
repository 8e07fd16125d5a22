-- Data lines whose field count differs from their file's header line.
WITH c AS (SELECT * FROM landed_lines WHERE ends_with(file_path, '.csv')),
h AS (SELECT file_path, CAST(len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS INTEGER) AS expected FROM c WHERE line_no = 1),
d AS (SELECT file_path, line_no, line, CAST(len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS INTEGER) AS found FROM c WHERE line_no > 1 AND line <> '')
SELECT d.file_path, d.line_no, h.expected, d.found, d.line
FROM d JOIN h USING (file_path) WHERE d.found <> h.expected
