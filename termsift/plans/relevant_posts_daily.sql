-- Daily merged posts and how many the naive Bayes model marks relevant.
WITH posts AS ({{upsert_posts}}),
model AS ({{train_naive_bayes}}),
cells AS (
    SELECT p.tweetid, p.createdAt, m.label_class, m.log_prior,
           CASE WHEN list_contains(list_filter(string_split(p.document, ','), lambda x: x <> ''), m.term)
                THEN m.log_present ELSE m.log_absent END AS ll
    FROM posts p, model m
),
per_class AS (
    SELECT tweetid, createdAt, label_class, any_value(log_prior) + sum(ll) AS l
    FROM cells GROUP BY tweetid, createdAt, label_class
),
scored AS (
    SELECT tweetid, createdAt,
           max(CASE WHEN label_class = 'p' THEN l END) - max(CASE WHEN label_class = 'not_p' THEN l END) AS score
    FROM per_class GROUP BY tweetid, createdAt
)
SELECT createdAt AS day, count(*) AS n_posts, count(*) FILTER (WHERE score > 0) AS n_relevant,
       count(*) FILTER (WHERE score > 0) / count(*)::DOUBLE AS share
FROM scored GROUP BY createdAt
