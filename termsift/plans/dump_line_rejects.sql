-- Refused dump lines with the first failing test.
WITH f AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS x
    FROM dump_lines WHERE file_name LIKE 'pre%' AND strpos(file_name, '/') = 0
),
r AS (
    SELECT file_name, line_no, len(x)::INTEGER AS n_fields,
           CASE WHEN len(x) <> 6 THEN 'field_count'
                WHEN NOT regexp_full_match(x[1], '-?[0-9]+') OR TRY_CAST(x[1] AS BIGINT) IS NULL THEN 'bad_id'
                WHEN NOT regexp_full_match(x[5], '-?[0-9]+') OR TRY_CAST(x[5] AS BIGINT) IS NULL THEN 'bad_epoch'
           END AS reason
    FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
