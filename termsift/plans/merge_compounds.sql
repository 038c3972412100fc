-- Training token lists with dictionary compounds of adjacent pairs merged: compounds in
-- window order, then the tokens whose rank among equal tokens exceeds how often their
-- value was consumed by a match.
WITH n AS ({{train_nouns}}),
d AS ({{read_word_list}}),
win AS (
    SELECT doc_id, i, nouns[i] AS x, nouns[i + 1] AS y
    FROM (SELECT doc_id, nouns, unnest(range(1, len(nouns))) AS i FROM n)
),
m AS (SELECT w.* FROM win w JOIN d ON d.term = w.x || w.y),
comp AS (SELECT doc_id, list(x || y ORDER BY i) AS compounds FROM m GROUP BY doc_id),
used AS (
    SELECT doc_id, v, count(*) AS c
    FROM (SELECT doc_id, x AS v FROM m UNION ALL SELECT doc_id, y AS v FROM m)
    GROUP BY doc_id, v
),
toks AS (SELECT doc_id, unnest(nouns) AS v, generate_subscripts(nouns, 1) AS pos FROM n),
ranked AS (SELECT doc_id, v, pos, row_number() OVER (PARTITION BY doc_id, v ORDER BY pos) AS r FROM toks),
surv AS (
    SELECT r.doc_id, list(r.v ORDER BY r.pos) AS rest
    FROM ranked r LEFT JOIN used u ON u.doc_id = r.doc_id AND u.v = r.v
    WHERE r.r > coalesce(u.c, 0)
    GROUP BY r.doc_id
)
SELECT n.doc_id,
       CASE WHEN comp.compounds IS NULL THEN n.nouns
            ELSE list_concat(comp.compounds, coalesce(surv.rest, []::VARCHAR[])) END AS terms
FROM n LEFT JOIN comp USING (doc_id) LEFT JOIN surv USING (doc_id)
