-- Noun-like tokens of whole raw training lines (no cleaning, no pairs), each followed by a comma.
WITH cleaned AS (
    SELECT line_no AS doc_id, NULL AS label, line AS clean FROM corpus_lines WHERE file_name = 'train.txt'
),
n AS ({{noun_tokens}})
SELECT doc_id, nouns AS terms, array_to_string(list_transform(nouns, lambda t: t || ','), '') AS encoded
FROM n
