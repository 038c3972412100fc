-- Mean-normalised occurrence count of every training term.
WITH counts AS ({{term_counts}}),
s AS (SELECT avg(cf) AS mean, max(cf) AS hi, min(cf) AS lo FROM counts)
SELECT term, cf,
       CASE WHEN s.hi = s.lo THEN 0.0 ELSE (cf - s.mean) / (s.hi - s.lo) END AS score
FROM counts, s
