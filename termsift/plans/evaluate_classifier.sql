-- Held-out accuracy, precision, recall and F1 of the naive Bayes classifier.
WITH s AS ({{classify_heldout}}),
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE label = 'p' AND predicted = 'p') AS tp,
           count(*) FILTER (WHERE label <> 'p' AND predicted = 'p') AS fp,
           count(*) FILTER (WHERE label = 'p' AND predicted <> 'p') AS fn,
           count(*) FILTER (WHERE label <> 'p' AND predicted <> 'p') AS tn
    FROM s
),
r AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS recall
    FROM c
)
SELECT n, tp, fp, fn, tn, CASE WHEN n > 0 THEN (tp + tn) / n::DOUBLE END AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
