-- For each topic, the 50 candidates (1,000 most frequent terms over topics 1-3) with
-- the highest information gain of that topic against the others, substring presence.
WITH texts AS (
    SELECT row_number() OVER () AS doc_id, domain AS label, text
    FROM marked_posts WHERE domain IN (1, 2, 3)
),
docs AS ({{terms_from_texts}}),
cf AS (SELECT term, count(*) AS cf FROM (SELECT unnest(terms) AS term FROM docs) GROUP BY term),
cand AS (SELECT term FROM cf ORDER BY cf DESC, term LIMIT 1000),
joined AS (SELECT doc_id, label AS domain, array_to_string(terms, ' ') AS s FROM docs),
g AS (SELECT unnest([1, 2, 3]) AS g),
tot AS (
    SELECT g.g, count(*)::DOUBLE AS n,
           (count(*) FILTER (WHERE j.domain = g.g))::DOUBLE AS p,
           (count(*) FILTER (WHERE j.domain <> g.g))::DOUBLE AS m
    FROM g, joined j GROUP BY g.g
),
pres AS (
    SELECT g.g, c.term,
           count(*) FILTER (WHERE j.domain = g.g) AS a, count(*) FILTER (WHERE j.domain <> g.g) AS b
    FROM g, cand c JOIN joined j ON contains(j.s, c.term)
    GROUP BY g.g, c.term
),
x AS (
    SELECT t.g, c.term, coalesce(pr.a, 0)::DOUBLE AS fa, coalesce(pr.b, 0)::DOUBLE AS fb,
           t.p - coalesce(pr.a, 0) AS fc, t.n - t.p - coalesce(pr.b, 0) AS fd, t.n, t.p, t.m
    FROM tot t CROSS JOIN cand c LEFT JOIN pres pr ON pr.g = t.g AND pr.term = c.term
),
s AS (
  SELECT g, term,
    (CASE WHEN p + m = 0 THEN 0 ELSE
       (CASE WHEN p > 0 THEN -(p / (p + m)) * log2(p / (p + m)) ELSE 0 END) +
       (CASE WHEN m > 0 THEN -(m / (p + m)) * log2(m / (p + m)) ELSE 0 END) END)
    - (fa + fb) / n * (CASE WHEN fa + fb = 0 THEN 0 ELSE
       (CASE WHEN fa > 0 THEN -(fa / (fa + fb)) * log2(fa / (fa + fb)) ELSE 0 END) +
       (CASE WHEN fb > 0 THEN -(fb / (fa + fb)) * log2(fb / (fa + fb)) ELSE 0 END) END)
    - (fc + fd) / n * (CASE WHEN fc + fd = 0 THEN 0 ELSE
       (CASE WHEN fc > 0 THEN -(fc / (fc + fd)) * log2(fc / (fc + fd)) ELSE 0 END) +
       (CASE WHEN fd > 0 THEN -(fd / (fc + fd)) * log2(fd / (fc + fd)) ELSE 0 END) END) AS score
  FROM x
),
r AS (SELECT g, term, round(score, 9) + 0.0 AS score,
             row_number() OVER (PARTITION BY g ORDER BY round(score, 9) DESC, term) AS rank FROM s)
SELECT g::INTEGER AS domain, rank::INTEGER AS rank, term, score FROM r WHERE rank <= 50
