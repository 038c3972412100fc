-- Saved 200-term vocabulary against the one fitted now.
WITH old AS (
    SELECT split_part(line, ',', 1) AS term, min(rk)::INTEGER AS old_rank
    FROM (SELECT line, row_number() OVER (ORDER BY line_no) AS rk FROM vocab_lines
          WHERE file_name = 'vocab_ig_200.txt' AND line <> '')
    GROUP BY 1
),
new AS (SELECT term, rank AS new_rank FROM ({{default_feature_selection}}))
SELECT coalesce(old.term, new.term) AS term, old_rank, new_rank,
       CASE WHEN old_rank IS NOT NULL AND new_rank IS NOT NULL THEN 'kept'
            WHEN old_rank IS NOT NULL THEN 'dropped' ELSE 'added' END AS status
FROM old FULL OUTER JOIN new ON old.term = new.term
