-- Encoded term lists of every health-topic post.
WITH texts AS (
    SELECT row_number() OVER () AS doc_id, tweetid AS label, text
    FROM marked_posts WHERE domain = 3
),
docs AS ({{terms_from_texts}})
SELECT label AS tweetid, ',' || array_to_string(terms, ',') || ',' AS keyword FROM docs
