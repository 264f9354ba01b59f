-- Held-out users and artists without training plays.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
plays AS (
  SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
  FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
  WHERE p.play_count IS NOT NULL),
bucketed AS (
  SELECT *, ('0x' || substr(md5(concat_ws(':', 13, user_id, artist_id)), 1, 8))::BIGINT % 10000 AS b FROM plays),
split AS (
  SELECT CASE WHEN b < 4000 THEN 'train' WHEN b < 8000 THEN 'validation' ELSE 'test' END AS split,
         user_id, artist_id, play_count
  FROM bucketed),
train AS (SELECT * FROM split WHERE split = 'train'),
train_users AS (SELECT DISTINCT user_id FROM train),
train_artists AS (SELECT DISTINCT artist_id FROM train),
candidates AS (SELECT DISTINCT artist_id FROM artist_catalog WHERE artist_id IN (SELECT artist_id FROM train_artists))
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train_users)) AS cold_users,
       count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT artist_id) FILTER (WHERE artist_id NOT IN (SELECT artist_id FROM train_artists)) AS cold_artists,
       count(*) FILTER (WHERE artist_id NOT IN (SELECT artist_id FROM train_artists)) AS cold_artist_rows
FROM split WHERE split IN ('validation', 'test') GROUP BY split
