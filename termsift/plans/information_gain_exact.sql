-- Information gain of every distinct training term with whole-term presence.
WITH docs AS ({{extract_terms}}),
tot AS (SELECT count(*)::DOUBLE AS n,
               (count(*) FILTER (WHERE label = 'p'))::DOUBLE AS p,
               (count(*) FILTER (WHERE label = 'n'))::DOUBLE AS m FROM docs),
pres AS (
    SELECT term, count(*) FILTER (WHERE label = 'p') AS a, count(*) FILTER (WHERE label <> 'p') AS b
    FROM (SELECT DISTINCT doc_id, label, unnest(terms) AS term FROM docs)
    GROUP BY term
),
x AS (SELECT term, a, b, a::DOUBLE AS fa, b::DOUBLE AS fb, tot.p - a AS fc, tot.n - tot.p - b AS fd,
             tot.n, tot.p, tot.m FROM pres, tot),
s AS (
  SELECT term, a, b,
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
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, term) AS rank,
       term, a, b, round(score, 9) + 0.0 AS score
FROM s
