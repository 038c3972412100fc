-- Naive Bayes scores of held-out documents: L_p - L_not_p over the model vocabulary.
WITH model AS ({{train_naive_bayes}}),
docs AS ({{heldout_terms}}),
cells AS (
    SELECT d.doc_id, d.label, m.label_class, m.log_prior,
           CASE WHEN list_contains(d.terms, m.term) THEN m.log_present ELSE m.log_absent END AS ll
    FROM docs d, model m
),
per_class AS (
    SELECT doc_id, label, label_class, any_value(log_prior) + sum(ll) AS l
    FROM cells GROUP BY doc_id, label, label_class
)
SELECT doc_id, label,
       max(CASE WHEN label_class = 'p' THEN l END) - max(CASE WHEN label_class = 'not_p' THEN l END) AS score,
       CASE WHEN max(CASE WHEN label_class = 'p' THEN l END)
                 - max(CASE WHEN label_class = 'not_p' THEN l END) > 0 THEN 'p' ELSE 'n' END AS predicted
FROM per_class GROUP BY doc_id, label
