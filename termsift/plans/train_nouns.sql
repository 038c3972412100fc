-- Noun-like tokens of every training document, before joined pairs.
WITH texts AS (
    SELECT line_no AS doc_id, regexp_extract(line, '^[^,\t]*') AS label,
           split_part(line, chr(9), 2) AS text
    FROM corpus_lines
    WHERE file_name = 'train.txt' AND strpos(line, chr(9)) > 0
),
cleaned AS (
    SELECT doc_id, label,
           regexp_replace(
               regexp_replace(text,
                   'http://(([a-zA-Z][-a-zA-Z0-9]*([.][a-zA-Z][-a-zA-Z0-9]*){0,3})||([0-9]{1,3}([.][0-9]{1,3}){3}))/[a-zA-Z0-9]*',
                   '', 'g'),
               '@[a-zA-Z0-9_:]*', '', 'g') AS clean
    FROM texts
)
SELECT * FROM ({{noun_tokens}})
