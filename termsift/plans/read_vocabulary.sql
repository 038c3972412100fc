-- The saved 200-term vocabulary: rank among non-empty lines, term before the first comma.
SELECT (row_number() OVER (ORDER BY line_no))::INTEGER AS rank, split_part(line, ',', 1) AS term
FROM vocab_lines
WHERE file_name = 'vocab_ig_200.txt' AND line <> ''
