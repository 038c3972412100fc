-- Stored term lists with their terms (empty pieces dropped, null gives none).
SELECT tweetid, keyword,
       coalesce(list_filter(string_split(keyword, ','), lambda x: x <> ''), []::VARCHAR[]) AS terms
FROM stored_terms
