-- TF-IDF weights rescaled around their occurrence-weighted mean, plus one.
WITH w AS ({{tfidf_weights}}),
s AS (SELECT sum(tf * weight) / sum(tf) AS mu, max(weight) AS hi, min(weight) AS lo FROM w)
SELECT doc_id, term, tf, weight,
       CASE WHEN s.hi = s.lo THEN 1.0 ELSE (weight - s.mu) / (s.hi - s.lo) + 1.0 END AS norm
FROM w, s
