-- Distinct posts per day whose terms include a dictionary compound.
WITH posts AS ({{upsert_posts}}),
dict AS ({{read_word_list}}),
occ AS (
    SELECT DISTINCT tweetid, createdAt,
           unnest(list_filter(string_split(document, ','), lambda x: x <> '')) AS term
    FROM posts
)
SELECT createdAt AS day, term AS compound, count(*) AS n_posts
FROM occ JOIN dict USING (term) GROUP BY createdAt, term
