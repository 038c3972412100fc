-- Information gain in bits of each first-stage candidate, substring presence.
WITH docs AS ({{extract_terms}}),
cells AS ({{term_contingency}}),
tot AS (SELECT count(*)::DOUBLE AS n,
               (count(*) FILTER (WHERE label = 'p'))::DOUBLE AS p,
               (count(*) FILTER (WHERE label = 'n'))::DOUBLE AS m FROM docs),
x AS (SELECT term, a::DOUBLE AS a, b::DOUBLE AS b, c::DOUBLE AS c, d::DOUBLE AS d FROM cells)
SELECT term,
  (CASE WHEN p + m = 0 THEN 0 ELSE
     (CASE WHEN p > 0 THEN -(p / (p + m)) * log2(p / (p + m)) ELSE 0 END) +
     (CASE WHEN m > 0 THEN -(m / (p + m)) * log2(m / (p + m)) ELSE 0 END) END)
  - (a + b) / n * (CASE WHEN a + b = 0 THEN 0 ELSE
     (CASE WHEN a > 0 THEN -(a / (a + b)) * log2(a / (a + b)) ELSE 0 END) +
     (CASE WHEN b > 0 THEN -(b / (a + b)) * log2(b / (a + b)) ELSE 0 END) END)
  - (c + d) / n * (CASE WHEN c + d = 0 THEN 0 ELSE
     (CASE WHEN c > 0 THEN -(c / (c + d)) * log2(c / (c + d)) ELSE 0 END) +
     (CASE WHEN d > 0 THEN -(d / (c + d)) * log2(d / (c + d)) ELSE 0 END) END) AS score
FROM x, tot
