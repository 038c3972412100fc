-- Typed dump posts: long id, Korean date (UTC+9, no daylight saving since 1988), coordinates.
WITH raw AS ({{read_posts_tsv}}),
t AS (
    SELECT *,
           CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tid,
           CASE WHEN regexp_full_match(epoch_ms, '-?[0-9]+') THEN TRY_CAST(epoch_ms AS BIGINT) END AS ms,
           TRY_CAST(lat AS DOUBLE) AS la, TRY_CAST(lon AS DOUBLE) AS lo
    FROM raw
)
SELECT file_name, line_no, tid AS tweetid,
       CAST(make_timestamp((ms + 32400000) * 1000) AS DATE) AS createdAt,
       text,
       CASE WHEN lat <> 'None' AND la IS NOT NULL AND lo IS NOT NULL THEN la END AS latitude,
       CASE WHEN lat <> 'None' AND la IS NOT NULL AND lo IS NOT NULL THEN lo END AS longitude
FROM t
