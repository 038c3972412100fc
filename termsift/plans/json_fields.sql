-- Fields of every crawler JSON line: whether it is one JSON object, raw id, time,
-- epoch and decoded text, and the JSON type of the text.
SELECT file_name, line_no,
       CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$._id') END AS id,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.created_at') END AS time,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.msg_create_at_forlong') END AS epoch_ms,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.text') END AS text,
       CASE WHEN json_valid(line) THEN json_type(line, '$.text') END AS text_type
FROM tweet_json_lines
