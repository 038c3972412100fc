-- Every training term ranked by mean TF-IDF (9 decimals) then term.
WITH s AS ({{tfidf_scores}})
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, term) AS rank,
       term, round(score, 9) AS score
FROM s
