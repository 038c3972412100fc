-- Noun-like tokens of 2+ characters of every training document, stop words included.
SELECT doc_id, nouns_all AS terms FROM ({{train_nouns}})
