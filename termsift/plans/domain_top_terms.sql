-- The 50 most frequent terms of each topic among marked posts.
WITH texts AS (
    SELECT row_number() OVER () AS doc_id, domain AS label, text
    FROM marked_posts WHERE domain IN (1, 2, 3)
),
docs AS ({{terms_from_texts}}),
counts AS (SELECT label AS domain, term, count(*) AS cf
           FROM (SELECT label, unnest(terms) AS term FROM docs) GROUP BY 1, 2),
ranked AS (SELECT domain, (row_number() OVER (PARTITION BY domain ORDER BY cf DESC, term))::INTEGER AS rank,
                  term, cf FROM counts)
SELECT domain::INTEGER AS domain, rank, term, cf FROM ranked WHERE rank <= 50
