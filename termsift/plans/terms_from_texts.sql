-- Term lists of the rows of a `texts` (doc_id, label, text) relation defined by the
-- including query: links then mentions removed, noun-like tokens without stop words, then
-- the joined adjacent pairs.  A null text has no terms.
WITH cleaned AS (
    SELECT doc_id, label,
           regexp_replace(
               regexp_replace(coalesce(text, ''),
                   'http://(([a-zA-Z][-a-zA-Z0-9]*([.][a-zA-Z][-a-zA-Z0-9]*){0,3})||([0-9]{1,3}([.][0-9]{1,3}){3}))/[a-zA-Z0-9]*',
                   '', 'g'),
               '@[a-zA-Z0-9_:]*', '', 'g') AS clean
    FROM texts
),
n AS ({{noun_tokens}})
SELECT doc_id, label,
       list_concat(nouns, list_transform(range(1, len(nouns)), lambda i: nouns[i] || nouns[i + 1])) AS terms
FROM n
