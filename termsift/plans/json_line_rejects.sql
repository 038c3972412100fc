-- Crawler lines the loader refuses, with the first failing test.
WITH f AS ({{json_fields}}),
r AS (
    SELECT file_name, line_no,
           CASE WHEN NOT is_object THEN 'not_json'
                WHEN id IS NULL OR NOT regexp_full_match(id, '-?[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL THEN 'no_id'
                WHEN epoch_ms IS NULL OR NOT regexp_full_match(epoch_ms, '-?[0-9]+')
                     OR TRY_CAST(epoch_ms AS BIGINT) IS NULL THEN 'no_time'
                WHEN text IS NULL OR text_type <> 'VARCHAR' THEN 'no_text'
           END AS reason
    FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
