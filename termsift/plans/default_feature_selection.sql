-- Top 200 of the 1,000 most frequent training terms by information gain.
WITH ig AS ({{information_gain}}),
cells AS ({{term_contingency}})
SELECT (row_number() OVER (ORDER BY round(ig.score, 9) DESC, ig.term))::INTEGER AS rank,
       ig.term, round(ig.score, 9) + 0.0 AS score, cells.a, cells.b
FROM ig JOIN cells USING (term)
ORDER BY rank
LIMIT 200
