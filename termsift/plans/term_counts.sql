-- Occurrences and document counts of every distinct training term.
WITH docs AS ({{extract_terms}}),
occ AS (SELECT doc_id, unnest(terms) AS term FROM docs)
SELECT term, count(*) AS cf, count(DISTINCT doc_id) AS df
FROM occ GROUP BY term
