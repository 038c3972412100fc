-- Accepted crawler lines as posts (file_name, line_no, tweetid, createdAt, text,
-- document, latitude, longitude); createdAt is the Korean (UTC+9) date.
WITH f AS ({{json_fields}}),
ok AS (
    SELECT row_number() OVER () AS doc_id, * FROM f
    WHERE is_object
      AND id IS NOT NULL AND regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
      AND epoch_ms IS NOT NULL AND regexp_full_match(epoch_ms, '-?[0-9]+') AND TRY_CAST(epoch_ms AS BIGINT) IS NOT NULL
      AND text IS NOT NULL AND text_type = 'VARCHAR'
),
texts AS (SELECT doc_id, NULL AS label, text FROM ok),
docs AS ({{terms_from_texts}})
SELECT ok.file_name, ok.line_no, CAST(ok.id AS BIGINT) AS tweetid,
       CAST(make_timestamp((CAST(ok.epoch_ms AS BIGINT) + 32400000) * 1000) AS DATE) AS createdAt,
       ok.text, ',' || array_to_string(d.terms, ',') || ',' AS document,
       NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM ok JOIN docs d USING (doc_id)
