-- One row per post id over both sources: content from the smallest
-- (createdAt, text, document), coordinates from the smallest non-null pair.
WITH rows AS (
    SELECT tweetid, createdAt, text, document, latitude, longitude FROM ({{dump_posts}})
    UNION ALL
    SELECT tweetid, createdAt, text, document, latitude, longitude FROM ({{json_posts}})
),
content AS (
    SELECT tweetid, createdAt, text, document, count(*) OVER (PARTITION BY tweetid) AS n_seen,
           row_number() OVER (PARTITION BY tweetid ORDER BY createdAt, text, document) AS k
    FROM rows
),
coords AS (
    SELECT tweetid, latitude, longitude,
           row_number() OVER (PARTITION BY tweetid ORDER BY latitude, longitude) AS k
    FROM rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT c.tweetid, c.createdAt, c.text, c.document, g.latitude, g.longitude, c.n_seen
FROM content c LEFT JOIN coords g ON g.tweetid = c.tweetid AND g.k = 1
WHERE c.k = 1
