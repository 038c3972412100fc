-- Term lists encoded as ',t1,t2,' (',,' for none).
WITH docs AS ({{extract_terms}})
SELECT doc_id, ',' || array_to_string(terms, ',') || ',' AS document FROM docs
