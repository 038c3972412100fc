-- Noun-like tokens of every training document without stop words, order and repeats kept.
SELECT doc_id, nouns AS terms FROM ({{train_nouns}})
