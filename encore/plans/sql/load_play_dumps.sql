-- Good play-count lines as typed rows.
WITH b AS (SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+', '') AS st FROM play_dump_lines),
f AS (SELECT *, CASE WHEN st = '' THEN []::VARCHAR[] ELSE string_split_regex(st, '[ \t]+') END AS f FROM b),
v AS (SELECT *, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS v1,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS v2,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS v3
      FROM f),
parsed AS (SELECT file_name, line_no, line, v1 AS user_id, v2 AS artist_id, v3 AS play_count,
  CASE WHEN n = 0 THEN 'blank' WHEN n < 3 THEN 'too_few_fields'
       WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') THEN 'user_not_integer' WHEN v1 IS NULL THEN 'user_out_of_range'
       WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'artist_not_integer' WHEN v2 IS NULL THEN 'artist_out_of_range'
       WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'count_not_integer' WHEN v3 IS NULL THEN 'count_out_of_range'
  END AS reason FROM v)
SELECT file_name, line_no, user_id, artist_id, play_count FROM parsed WHERE reason IS NULL
