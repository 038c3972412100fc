-- Distinct non-empty pieces of line 1 of the compound dictionary.
SELECT DISTINCT w AS term
FROM (SELECT unnest(string_split(line, ',')) AS w FROM word_lists
      WHERE list_name = 'keywords' AND line_no = 1)
WHERE w <> ''
