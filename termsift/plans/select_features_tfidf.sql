-- Top 200 by information gain of the 1,000 best terms by mean TF-IDF.
WITH docs AS ({{extract_terms}}),
ranked AS ({{top_terms}}),
cand AS (SELECT term, rank AS stage1_rank FROM ranked WHERE rank <= 1000),
tot AS (SELECT count(*)::DOUBLE AS n,
               (count(*) FILTER (WHERE label = 'p'))::DOUBLE AS p,
               (count(*) FILTER (WHERE label = 'n'))::DOUBLE AS m FROM docs),
joined AS (SELECT label, array_to_string(terms, ' ') AS s FROM docs),
pres AS (
    SELECT c.term, count(*) FILTER (WHERE j.label = 'p') AS a, count(*) FILTER (WHERE j.label <> 'p') AS b
    FROM cand c JOIN joined j ON contains(j.s, c.term) GROUP BY c.term
),
x AS (SELECT c.term, c.stage1_rank, coalesce(pres.a, 0)::DOUBLE AS fa, coalesce(pres.b, 0)::DOUBLE AS fb,
             tot.p - coalesce(pres.a, 0) AS fc, tot.n - tot.p - coalesce(pres.b, 0) AS fd,
             tot.n, tot.p, tot.m
      FROM cand c LEFT JOIN pres USING (term), tot),
s AS (
  SELECT term, stage1_rank,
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
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, term))::INTEGER AS rank,
       term, round(score, 9) + 0.0 AS score, stage1_rank::INTEGER AS stage1_rank
FROM s ORDER BY rank LIMIT 200
