-- Normalised TF-IDF rows of the training documents over the saved 200-term vocabulary.
WITH docs AS ({{extract_terms}}),
v AS (SELECT (row_number() OVER (ORDER BY line_no))::INTEGER AS rank, split_part(line, ',', 1) AS term
      FROM vocab_lines WHERE file_name = 'vocab_ig_200.txt' AND line <> ''),
w AS ({{normalize_weights}}),
cells AS (
    SELECT d.doc_id, v.rank, coalesce(w.norm, 0.0) AS value
    FROM docs d CROSS JOIN v LEFT JOIN w ON w.doc_id = d.doc_id AND w.term = v.term
)
SELECT d.doc_id, d.label, list(c.value ORDER BY c.rank) AS features
FROM docs d JOIN cells c USING (doc_id)
GROUP BY d.doc_id, d.label
