-- For each day and grid cell with posts: posts and relevant posts in the three-by-three
-- window around it, and the log-likelihood ratio of a higher share there than elsewhere.
WITH placed AS (
    SELECT createdAt AS day, floor(4 * latitude)::INT AS y, floor(4 * longitude)::INT AS x, score > 0 AS relevant
    FROM ({{scored_posts}})
),
windows AS (
    SELECT o.day, o.y, o.x, count(*) AS n, count(*) FILTER (WHERE p.relevant) AS c
    FROM (SELECT DISTINCT day, y, x FROM placed) o
    JOIN placed p ON p.day IS NOT DISTINCT FROM o.day AND abs(p.y - o.y) <= 1 AND abs(p.x - o.x) <= 1
    GROUP BY ALL
),
totals AS (SELECT day, count(*) AS n_all, count(*) FILTER (WHERE relevant) AS c_all FROM placed GROUP BY day),
parts AS (
    SELECT w.*, n_all, c_all,
           list_sum(list_transform([[c, n], [n - c, n], [c_all - c, n_all - n], [n_all - n - c_all + c, n_all - n]],
                                   lambda v: CASE WHEN v[1] > 0 THEN v[1] * ln(v[1] / v[2]) ELSE 0 END))
           - list_sum(list_transform([[c_all, n_all], [n_all - c_all, n_all]],
                                     lambda v: CASE WHEN v[1] > 0 THEN v[1] * ln(v[1] / v[2]) ELSE 0 END)) AS ratio
    FROM windows w JOIN totals t ON t.day IS NOT DISTINCT FROM w.day
)
SELECT day, y AS cell_y, x AS cell_x, n AS n_posts, c AS n_relevant,
       CASE WHEN c * n_all > c_all * n THEN round(ratio, 6) ELSE 0 END AS score
FROM parts
