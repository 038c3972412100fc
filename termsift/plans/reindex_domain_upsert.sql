-- Stored term lists where every health-topic post keeps exactly its current list.
WITH fresh_rows AS ({{index_domain_terms}}),
fresh AS (SELECT tweetid, min(keyword) AS keyword FROM fresh_rows GROUP BY tweetid)
SELECT tweetid, keyword FROM stored_terms WHERE tweetid NOT IN (SELECT tweetid FROM fresh)
UNION ALL
SELECT tweetid, keyword FROM fresh
