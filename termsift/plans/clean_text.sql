-- Training texts with http links and then @mentions removed.
SELECT line_no AS doc_id, split_part(line, chr(9), 2) AS text,
       regexp_replace(
           regexp_replace(split_part(line, chr(9), 2),
               'http://(([a-zA-Z][-a-zA-Z0-9]*([.][a-zA-Z][-a-zA-Z0-9]*){0,3})||([0-9]{1,3}([.][0-9]{1,3}){3}))/[a-zA-Z0-9]*',
               '', 'g'),
           '@[a-zA-Z0-9_:]*', '', 'g') AS clean
FROM corpus_lines
WHERE file_name = 'train.txt' AND strpos(line, chr(9)) > 0
