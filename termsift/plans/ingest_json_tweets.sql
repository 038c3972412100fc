-- Accepted crawler lines as rows of the posts table.
SELECT tweetid, createdAt, text, document, latitude, longitude FROM ({{json_posts}})
