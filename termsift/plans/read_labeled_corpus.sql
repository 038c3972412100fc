-- Documents of both corpus files: label before the first comma or tab, text = second tab field.
SELECT file_name, line_no AS doc_id,
       regexp_extract(line, '^[^,\t]*') AS label,
       split_part(line, chr(9), 2) AS text
FROM corpus_lines
WHERE strpos(line, chr(9)) > 0
