-- Present cells of the binary matrix over the saved 1,000-term vocabulary.
WITH docs AS ({{extract_terms}}),
v AS (SELECT (row_number() OVER (ORDER BY line_no))::INTEGER AS rank, split_part(line, ',', 1) AS term
      FROM vocab_lines WHERE file_name = 'vocab_tf_1000.txt' AND line <> ''),
cells AS (SELECT DISTINCT doc_id, unnest(terms) AS term FROM docs)
SELECT c.doc_id, v.rank, v.term FROM cells c JOIN v USING (term)
