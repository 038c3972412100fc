-- Normalised TF-IDF rows of the training documents over the default 200-term vocabulary.
WITH docs AS ({{extract_terms}}),
sel AS ({{default_feature_selection}}),
w AS ({{normalize_weights}}),
cells AS (
    SELECT d.doc_id, s.rank, coalesce(w.norm, 0.0) AS value
    FROM docs d CROSS JOIN sel s LEFT JOIN w ON w.doc_id = d.doc_id AND w.term = s.term
)
SELECT d.doc_id, d.label, list(c.value ORDER BY c.rank) AS features
FROM docs d JOIN cells c USING (doc_id)
GROUP BY d.doc_id, d.label
