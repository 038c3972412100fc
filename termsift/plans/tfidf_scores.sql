-- Mean TF-IDF of a term over its occurrences.
WITH w AS ({{tfidf_weights}})
SELECT term, sum(tf * weight) / sum(tf) AS score FROM w GROUP BY term
