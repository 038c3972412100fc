-- Documents containing both terms of each pair of the default 200-term vocabulary.
WITH docs AS ({{extract_terms}}),
sel AS ({{default_feature_selection}}),
present AS (
    SELECT DISTINCT d.doc_id, t.term
    FROM (SELECT doc_id, unnest(terms) AS term FROM docs) t
    JOIN sel USING (term) JOIN docs d USING (doc_id)
)
SELECT a.term AS term_1, b.term AS term_2, count(*) AS n_docs
FROM present a JOIN present b ON a.doc_id = b.doc_id AND a.term < b.term
GROUP BY a.term, b.term
