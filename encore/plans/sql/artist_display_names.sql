-- Largest non-NULL name per catalog id, with the id's row count.
SELECT artist_id, max(artist_name) AS artist_name, count(*) AS n_rows FROM artist_catalog GROUP BY artist_id
