-- Term lists of the held-out file, extracted as for the training file.
WITH texts AS (
    SELECT line_no AS doc_id, regexp_extract(line, '^[^,\t]*') AS label,
           split_part(line, chr(9), 2) AS text
    FROM corpus_lines
    WHERE file_name = 'heldout.txt' AND strpos(line, chr(9)) > 0
)
SELECT * FROM ({{terms_from_texts}})
