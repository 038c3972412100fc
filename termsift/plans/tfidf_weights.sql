-- tf times idf for each distinct (document, term).
WITH docs AS ({{extract_terms}}),
idf AS ({{idf_table}}),
pairs AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(terms) AS term FROM docs)
    GROUP BY doc_id, term
)
SELECT p.doc_id, p.term, p.tf, p.tf * i.idf AS weight
FROM pairs p JOIN idf i USING (term)
