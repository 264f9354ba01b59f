-- One row per (user, canonical artist) with summed counts.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
plays AS (
  SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
  FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
  WHERE p.play_count IS NOT NULL),
names AS (SELECT artist_id, max(artist_name) AS artist_name FROM artist_catalog GROUP BY artist_id)
SELECT user_id, artist_id, CAST(sum(play_count) AS BIGINT) AS play_count, count(*) AS n_rows
FROM plays GROUP BY user_id, artist_id
