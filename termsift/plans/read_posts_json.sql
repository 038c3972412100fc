-- id, created_at, epoch milliseconds and decoded text of each crawler line as strings.
WITH f AS ({{json_fields}})
SELECT file_name, line_no,
       CASE WHEN is_object THEN id END AS id, CASE WHEN is_object THEN time END AS time,
       CASE WHEN is_object THEN epoch_ms END AS epoch_ms, CASE WHEN is_object THEN text END AS text
FROM f
