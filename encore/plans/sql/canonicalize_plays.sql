-- Play rows with artist ids mapped one hop through the largest alias target.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id)
SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
