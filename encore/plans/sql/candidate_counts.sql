-- Per evaluated user: candidates, cutoff and distinct training artists.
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
candidates AS (SELECT DISTINCT artist_id FROM artist_catalog WHERE artist_id IN (SELECT artist_id FROM train_artists)),
evaluated AS (
  SELECT user_id, count(*) AS x FROM split WHERE split = 'validation' AND user_id IN (SELECT user_id FROM train_users)
  GROUP BY user_id),
train_pairs AS (SELECT DISTINCT user_id, artist_id FROM train)
SELECT u.user_id,
       (SELECT count(*) FROM candidates) - (SELECT count(*) FROM train_pairs t WHERE t.user_id = u.user_id AND t.artist_id IN (SELECT artist_id FROM candidates)) AS n_candidates,
       u.x,
       (SELECT count(*) FROM train_pairs t WHERE t.user_id = u.user_id) AS n_train_artists
FROM evaluated u
