-- Noun-like tokens of each row of a `cleaned` (doc_id, label, clean) relation defined by the
-- including query: letter and digit runs, tagged by the lexicon or by script, kept when 2+
-- characters long with a noun-like tag.  nouns_all keeps stop words, nouns drops them.
WITH stop AS (
    SELECT DISTINCT w FROM (SELECT unnest(string_split(line, ',')) AS w
                            FROM word_lists WHERE list_name = 'stopword' AND line_no = 1)
    WHERE w <> ''
),
toks AS (
    SELECT doc_id, unnest(t) AS surface, generate_subscripts(t, 1) AS pos
    FROM (SELECT doc_id, regexp_extract_all(clean, '\p{L}+|\p{Nd}+') AS t FROM cleaned)
),
tagged AS (
    SELECT k.doc_id, k.pos, k.surface, s.w IS NOT NULL AS is_stop,
           coalesce(x.tag,
                    CASE WHEN regexp_matches(k.surface, '\p{Hangul}') THEN 'NNG'
                         WHEN regexp_full_match(k.surface, '\p{Nd}+') THEN 'SN'
                         ELSE 'SL' END) AS tag
    FROM toks k
    LEFT JOIN tagger_lexicon x ON x.surface = k.surface
    LEFT JOIN stop s ON s.w = k.surface
),
kept AS (
    SELECT doc_id, list(surface ORDER BY pos) AS nouns_all,
           list(surface ORDER BY pos) FILTER (WHERE NOT is_stop) AS nouns
    FROM tagged
    WHERE length(surface) >= 2 AND regexp_matches(tag, 'NNG|NNP|NNB|NR|NP|SL')
    GROUP BY doc_id
)
SELECT c.doc_id, c.label, coalesce(k.nouns_all, []::VARCHAR[]) AS nouns_all,
       coalesce(k.nouns, []::VARCHAR[]) AS nouns
FROM cleaned c LEFT JOIN kept k USING (doc_id)
