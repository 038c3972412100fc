-- Smoothed inverse document frequency ln((N + 1) / (df + 1)).
WITH docs AS ({{extract_terms}}),
n AS (SELECT count(*) AS n FROM docs),
counts AS ({{term_counts}})
SELECT term, df, ln((n.n + 1.0) / (df + 1.0)) AS idf FROM counts, n
