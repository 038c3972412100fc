-- Documents by substring presence and class for the 1,000 most frequent terms.
WITH docs AS ({{extract_terms}}),
counts AS ({{term_counts}}),
cand AS (SELECT term FROM counts ORDER BY cf DESC, term LIMIT 1000),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 'p') AS p FROM docs),
joined AS (SELECT label, array_to_string(terms, ' ') AS s FROM docs),
pres AS (
    SELECT c.term,
           count(*) FILTER (WHERE j.label = 'p') AS a,
           count(*) FILTER (WHERE j.label <> 'p') AS b
    FROM cand c JOIN joined j ON contains(j.s, c.term)
    GROUP BY c.term
)
SELECT c.term, coalesce(pres.a, 0) AS a, coalesce(pres.b, 0) AS b,
       tot.p - coalesce(pres.a, 0) AS c, tot.n - tot.p - coalesce(pres.b, 0) AS d
FROM cand c LEFT JOIN pres USING (term), tot
