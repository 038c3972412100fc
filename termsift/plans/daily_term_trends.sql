-- Distinct posts and occurrences of each term per Korean day, over merged posts.
WITH posts AS ({{upsert_posts}}),
occ AS (
    SELECT tweetid, createdAt, unnest(list_filter(string_split(document, ','), lambda x: x <> '')) AS term
    FROM posts
)
SELECT createdAt AS day, term, count(DISTINCT tweetid) AS n_posts, count(*) AS mentions
FROM occ GROUP BY createdAt, term
