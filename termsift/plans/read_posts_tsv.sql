-- Six raw fields of six-field lines of pre* files outside subfolders.
WITH f AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS x
    FROM dump_lines WHERE file_name LIKE 'pre%' AND strpos(file_name, '/') = 0
)
SELECT file_name, line_no, x[1] AS id, x[2] AS lat, x[3] AS lon, x[4] AS time,
       x[5] AS epoch_ms, x[6] AS text
FROM f WHERE len(x) = 6
