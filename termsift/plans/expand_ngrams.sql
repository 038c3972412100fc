-- Unigrams then joined bigrams of each training document.
SELECT doc_id, terms FROM ({{extract_terms}})
