-- Hot cells joined over touching cells and neighbouring days, with the posts in them and their leading term.
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY day, cell_y, cell_x) AS id, day, cell_y, cell_x
    FROM ({{outbreak_hotspots}}) WHERE score >= 2 AND day IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM hot a JOIN hot b
    ON abs(a.day - b.day) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached AS (
    SELECT id AS a, id AS b FROM hot
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
members AS MATERIALIZED (SELECT h.*, r.first FROM hot h JOIN (SELECT a AS id, min(b) AS first FROM reached GROUP BY a) r USING (id)),
posts AS MATERIALIZED (
    SELECT m.first, s.tweetid, s.score > 0 AS relevant
    FROM ({{scored_posts}}) s JOIN members m
    ON s.createdAt = m.day AND floor(4 * s.latitude) = m.cell_y AND floor(4 * s.longitude) = m.cell_x
),
terms AS (
    SELECT p.first, v.term, count(*) AS n
    FROM posts p JOIN ({{upsert_posts}}) u USING (tweetid)
    JOIN ({{default_feature_selection}}) v ON list_contains(string_split(trim(u.document, ','), ','), v.term)
    WHERE p.relevant GROUP BY ALL
),
tops AS (SELECT first, term FROM terms QUALIFY row_number() OVER (PARTITION BY first ORDER BY n DESC, term) = 1)
SELECT h.day AS first_day, h.cell_y, h.cell_x, m.last_day, m.n_hot, p.n_posts, p.n_relevant, t.term AS top_term
FROM (SELECT first, max(day) AS last_day, count(*) AS n_hot FROM members GROUP BY first) m
JOIN hot h ON h.id = m.first
JOIN (SELECT first, count(*) AS n_posts, count(*) FILTER (WHERE relevant) AS n_relevant FROM posts GROUP BY first) p ON p.first = m.first
LEFT JOIN tops t ON t.first = m.first
