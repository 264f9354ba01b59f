-- Catalog rows of ids no line gives, plus the last delivered name per given id.
WITH b AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM artist_dump_lines),
f AS (SELECT *, string_split(body, chr(9)) AS f FROM b),
v AS (SELECT *, len(f) >= 2 AS has_tab, f[1] AS f1, CASE WHEN len(f) >= 2 THEN f[2] END AS f2,
         CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS v1,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS v2
      FROM f),
parsed AS (SELECT file_name, line_no, line, v1 AS artist_id, f2 AS artist_name, CASE WHEN body = '' THEN 'blank' WHEN NOT has_tab THEN 'no_tab'
       WHEN NOT regexp_full_match(f1, ' *[+-]?[0-9]+ *') THEN 'id_not_integer' WHEN v1 IS NULL THEN 'id_out_of_range' END AS reason FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) AS rn FROM parsed WHERE reason IS NULL),
last AS (SELECT artist_id, artist_name FROM r WHERE rn = 1)
SELECT artist_id, artist_name FROM artist_catalog c WHERE artist_id NOT IN (SELECT artist_id FROM last)
UNION ALL SELECT artist_id, artist_name FROM last
