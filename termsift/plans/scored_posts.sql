-- Merged posts with the naive Bayes score of their terms; above 0 is relevant.
WITH posts AS ({{upsert_posts}}),
model AS ({{train_naive_bayes}}),
cells AS (
    SELECT p.tweetid, p.createdAt, p.latitude, p.longitude, m.label_class, m.log_prior,
           CASE WHEN list_contains(string_split(trim(p.document, ','), ','), m.term)
                THEN m.log_present ELSE m.log_absent END AS ll
    FROM posts p, model m
    WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
)
SELECT tweetid, createdAt, latitude, longitude,
       max(log_prior) FILTER (WHERE label_class = 'p') + sum(ll) FILTER (WHERE label_class = 'p')
       - max(log_prior) FILTER (WHERE label_class = 'not_p') - sum(ll) FILTER (WHERE label_class = 'not_p') AS score
FROM cells GROUP BY ALL
