-- Bernoulli naive Bayes over the default 200-term vocabulary, Laplace smoothing.
WITH docs AS ({{extract_terms}}),
sel AS ({{default_feature_selection}}),
cls AS (SELECT doc_id, CASE WHEN label = 'p' THEN 'p' ELSE 'not_p' END AS c FROM docs),
sizes AS (SELECT c, count(*) AS n_c FROM cls GROUP BY c),
n AS (SELECT count(*) AS n FROM docs),
present AS (SELECT DISTINCT doc_id, unnest(terms) AS term FROM docs),
counts AS (
    SELECT cls.c, present.term, count(*) AS n_ci
    FROM present JOIN cls USING (doc_id) JOIN sel USING (term)
    GROUP BY cls.c, present.term
),
grid AS (SELECT s.c, sel.rank, sel.term, s.n_c FROM sizes s, sel)
SELECT g.c AS label_class, g.rank, g.term,
       ln(g.n_c / n.n) AS log_prior,
       ln((coalesce(k.n_ci, 0) + 1.0) / (g.n_c + 2.0)) AS log_present,
       ln(1 - (coalesce(k.n_ci, 0) + 1.0) / (g.n_c + 2.0)) AS log_absent
FROM grid g CROSS JOIN n LEFT JOIN counts k ON k.c = g.c AND k.term = g.term
