-- Binary rows of the training documents over the default 200-term vocabulary.
WITH docs AS ({{extract_terms}}),
sel AS ({{default_feature_selection}}),
v AS (SELECT list(term ORDER BY rank) AS terms FROM sel)
SELECT d.doc_id, d.label,
       list_transform(v.terms, lambda t: CASE WHEN list_contains(d.terms, t) THEN 1 ELSE 0 END)::INTEGER[] AS features
FROM docs d, v
