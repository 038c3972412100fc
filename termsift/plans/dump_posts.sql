-- Accepted dump lines as posts with file_name and line_no.
WITH f AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS x
    FROM dump_lines WHERE file_name LIKE 'pre%' AND strpos(file_name, '/') = 0
),
ok AS (
    SELECT row_number() OVER () AS doc_id, file_name, line_no, x FROM f
    WHERE len(x) = 6 AND regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(x[5], '-?[0-9]+') AND TRY_CAST(x[5] AS BIGINT) IS NOT NULL
),
texts AS (SELECT doc_id, NULL AS label, x[6] AS text FROM ok),
docs AS ({{terms_from_texts}}),
t AS (SELECT *, TRY_CAST(x[2] AS DOUBLE) AS la, TRY_CAST(x[3] AS DOUBLE) AS lo FROM ok)
SELECT t.file_name, t.line_no, CAST(t.x[1] AS BIGINT) AS tweetid,
       CAST(make_timestamp((CAST(t.x[5] AS BIGINT) + 32400000) * 1000) AS DATE) AS createdAt,
       t.x[6] AS text, ',' || array_to_string(d.terms, ',') || ',' AS document,
       CASE WHEN t.x[2] <> 'None' AND la IS NOT NULL AND lo IS NOT NULL THEN la END AS latitude,
       CASE WHEN t.x[2] <> 'None' AND la IS NOT NULL AND lo IS NOT NULL THEN lo END AS longitude
FROM t JOIN docs d USING (doc_id)
