-- Sparse rows over all terms, ranked by information gain with substring presence.
WITH docs AS ({{extract_terms}}),
tot AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE label = 'p'))::DOUBLE AS p,
               (count(*) FILTER (WHERE label = 'n'))::DOUBLE AS m FROM docs),
joined AS (SELECT label, array_to_string(terms, ' ') AS s FROM docs),
x AS (
    SELECT c.term, n, p, m, (count(*) FILTER (WHERE j.label = 'p'))::DOUBLE AS a,
           (count(*) FILTER (WHERE j.label <> 'p'))::DOUBLE AS b
    FROM (SELECT DISTINCT unnest(terms) AS term FROM docs) c JOIN joined j ON contains(j.s, c.term), tot
    GROUP BY ALL
),
splits AS (SELECT term, n, [[p, m], [a, b], [p - a, n - p - b]] AS pairs FROM x),
bits AS (
    SELECT term, n, pairs, list_transform(pairs, lambda v:
        (CASE WHEN v[1] > 0 THEN -(v[1] / (v[1] + v[2])) * log2(v[1] / (v[1] + v[2])) ELSE 0 END)
        + (CASE WHEN v[2] > 0 THEN -(v[2] / (v[1] + v[2])) * log2(v[2] / (v[1] + v[2])) ELSE 0 END)) AS h
    FROM splits
),
vocab AS (
    SELECT term, row_number() OVER (ORDER BY round(
        h[1] - (pairs[2][1] + pairs[2][2]) / n * h[2] - (pairs[3][1] + pairs[3][2]) / n * h[3], 9) DESC, term) AS rank
    FROM bits
),
cells AS (
    SELECT doc_id, list(rank ORDER BY rank) AS ranks, list(norm ORDER BY rank) AS weights
    FROM ({{normalize_weights}}) JOIN vocab USING (term) GROUP BY doc_id
)
SELECT d.doc_id, d.label, coalesce(ranks, []) AS ranks, coalesce(weights, []) AS weights
FROM docs d LEFT JOIN cells USING (doc_id)
