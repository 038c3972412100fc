-- Sets of two or more words that enough training documents share, grown word by word.
WITH RECURSIVE docs AS (SELECT row_number() OVER () AS id, e.label, list_distinct(r.terms) AS terms
                        FROM ({{remove_stopwords}}) r JOIN ({{extract_terms}}) e USING (doc_id)),
least AS (SELECT greatest(5, count(*) / 200) AS m FROM docs),
word_docs AS (SELECT term, list(id) AS ids FROM (SELECT id, unnest(terms) AS term FROM docs) GROUP BY term
              HAVING count(*) >= (SELECT m FROM least)),
sets AS (
    SELECT [term] AS names, ids FROM word_docs
    UNION ALL
    SELECT list_append(s.names, w.term), list_intersect(s.ids, w.ids)
    FROM sets s JOIN word_docs w ON w.term > s.names[-1]
    WHERE len(list_intersect(s.ids, w.ids)) >= (SELECT m FROM least)
),
relevant AS (SELECT list(id) AS ids FROM docs WHERE label = 'p')
SELECT array_to_string(names, ',') AS terms, len(names)::INT AS n_terms, len(s.ids) AS n_docs,
       coalesce(len(list_intersect(s.ids, r.ids)), 0) AS n_relevant
FROM sets s, relevant r WHERE len(names) > 1
