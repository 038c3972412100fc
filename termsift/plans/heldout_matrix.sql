-- Binary rows of the held-out file over the saved 200-term vocabulary.
WITH docs AS ({{heldout_terms}}),
v AS (SELECT list(split_part(line, ',', 1) ORDER BY line_no) AS terms
      FROM vocab_lines WHERE file_name = 'vocab_ig_200.txt' AND line <> '')
SELECT d.doc_id, d.label,
       list_transform(v.terms, lambda t: CASE WHEN list_contains(d.terms, t) THEN 1 ELSE 0 END)::INTEGER[] AS features
FROM docs d, v
