-- Posts accepted more than once across dump and crawler files.
WITH rows AS (
    SELECT tweetid, file_name, text FROM ({{dump_posts}})
    UNION ALL
    SELECT tweetid, file_name, text FROM ({{json_posts}})
)
SELECT tweetid, count(*) AS n_rows, count(DISTINCT file_name) AS n_files, count(DISTINCT text) AS n_texts
FROM rows GROUP BY tweetid HAVING count(*) > 1
