-- Strings that posts use with three or more different particles and that the morpheme dictionary lacks.
WITH posts AS (SELECT tweetid, text FROM ({{upsert_posts}})),
words AS (
    SELECT DISTINCT tweetid, unnest(regexp_extract_all(
        regexp_replace(
            regexp_replace(text,
                'http://(([a-zA-Z][-a-zA-Z0-9]*([.][a-zA-Z][-a-zA-Z0-9]*){0,3})||([0-9]{1,3}([.][0-9]{1,3}){3}))/[a-zA-Z0-9]*',
                '', 'g'),
            '@[a-zA-Z0-9_:]*', '', 'g'),
        '[\p{L}\p{Nd}]+')) AS word
    FROM posts
),
particles AS (
    SELECT DISTINCT surface AS particle FROM morpheme_dictionary
    WHERE (tag LIKE 'JK%' OR tag LIKE 'JX%') AND surface <> ''
    UNION ALL SELECT ''
),
readings AS (
    SELECT tweetid, left(word, length(word) - length(particle)) AS surface, particle
    FROM words JOIN particles ON ends_with(word, particle)
    WHERE regexp_full_match(word, '[가-힣]+') AND length(word) - length(particle) >= 2
)
SELECT surface, count(DISTINCT particle) FILTER (WHERE particle <> '') AS n_particles, count(DISTINCT tweetid) AS n_posts
FROM readings
WHERE surface NOT IN (SELECT surface FROM morpheme_dictionary)
GROUP BY surface HAVING n_particles >= 3
