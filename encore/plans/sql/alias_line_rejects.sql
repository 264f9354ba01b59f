-- Malformed alias lines with the first rule broken.
WITH b AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM alias_dump_lines),
f AS (SELECT *, string_split(body, chr(9)) AS f FROM b),
v AS (SELECT *, len(f) >= 2 AS has_tab, f[1] AS f1, CASE WHEN len(f) >= 2 THEN f[2] END AS f2,
         CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS v1,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS v2
      FROM f),
parsed AS (SELECT file_name, line_no, line, CASE WHEN body = '' THEN 'blank' WHEN NOT has_tab THEN 'no_tab'
       WHEN NOT regexp_full_match(f1, ' *[+-]?[0-9]+ *') THEN 'id_not_integer' WHEN v1 IS NULL THEN 'id_out_of_range'
       WHEN f2 = '' THEN 'missing_target'
       WHEN NOT regexp_full_match(f2, ' *[+-]?[0-9]+ *') THEN 'target_not_integer' WHEN v2 IS NULL THEN 'target_out_of_range' END AS reason FROM v)
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
