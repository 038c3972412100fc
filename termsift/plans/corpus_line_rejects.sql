-- Corpus lines without a tab, or with a label other than p or n.
SELECT file_name, line_no, regexp_extract(line, '^[^,\t]*') AS label,
       CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_text' ELSE 'odd_label' END AS reason
FROM corpus_lines
WHERE strpos(line, chr(9)) = 0 OR regexp_extract(line, '^[^,\t]*') NOT IN ('p', 'n')
