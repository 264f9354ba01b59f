-- Catalog ids with two or more rows and their distinct non-NULL names.
SELECT artist_id, count(*) AS n_rows, count(DISTINCT artist_name) AS n_names,
       coalesce(list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)), []) AS names,
       bool_or(artist_name IS NULL) AS has_null
FROM artist_catalog GROUP BY artist_id HAVING count(*) >= 2
