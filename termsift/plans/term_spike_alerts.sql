-- Days where a term's post count is at least 20 and at least 5 times its daily mean.
WITH posts AS ({{upsert_posts}}),
span AS (SELECT min(createdAt) AS lo, max(createdAt) AS hi FROM posts),
trends AS ({{daily_term_trends}}),
avgs AS (SELECT term, sum(n_posts) / ((SELECT hi - lo FROM span) + 1)::DOUBLE AS avg FROM trends GROUP BY term)
SELECT t.day, t.term, t.n_posts, a.avg
FROM trends t JOIN avgs a USING (term)
WHERE t.n_posts >= 20 AND t.n_posts >= 5 * a.avg
