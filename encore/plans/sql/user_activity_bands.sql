-- Users per power-of-two band of distinct canonical artists.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
plays AS (
  SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
  FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
  WHERE p.play_count IS NOT NULL),
names AS (SELECT artist_id, max(artist_name) AS artist_name FROM artist_catalog GROUP BY artist_id),
d AS (SELECT user_id, count(DISTINCT artist_id) AS d FROM plays GROUP BY user_id)
SELECT CAST(floor(log2(d)) AS INTEGER) AS band, CAST(power(2, floor(log2(d))) AS BIGINT) AS min_artists, count(*) AS users
FROM d GROUP BY 1, 2
