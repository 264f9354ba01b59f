-- Validation overlap by power-of-two band of the user's training rows.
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
train_pairs AS (SELECT DISTINCT user_id, artist_id FROM train),
needs AS (SELECT user_id, x AS k FROM evaluated),
ranked AS (
  SELECT u.user_id, c.artist_id, CAST((u.user_id % 11 - 5) * (c.artist_id % 11 - 5) + (u.user_id % 13 - 6) * (c.artist_id % 13 - 6)
       + (u.user_id % 17 - 8) * (c.artist_id % 17 - 8) + (u.user_id % 19 - 9) * (c.artist_id % 19 - 9) AS DOUBLE) AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY (u.user_id % 11 - 5) * (c.artist_id % 11 - 5) + (u.user_id % 13 - 6) * (c.artist_id % 13 - 6)
       + (u.user_id % 17 - 8) * (c.artist_id % 17 - 8) + (u.user_id % 19 - 9) * (c.artist_id % 19 - 9) DESC, c.artist_id) - 1 AS position
  FROM needs u, candidates c
  WHERE NOT EXISTS (SELECT 1 FROM train_pairs t WHERE t.user_id = u.user_id AND t.artist_id = c.artist_id)),
hits AS (
  SELECT r.user_id, count(*) AS hits FROM ranked r JOIN needs n USING (user_id)
  WHERE r.position < n.k AND (r.user_id, r.artist_id) IN (SELECT user_id, artist_id FROM split WHERE split = 'validation')
  GROUP BY r.user_id),
t AS (SELECT user_id, count(*) AS t FROM train GROUP BY user_id)
SELECT CAST(floor(log2(t.t)) AS INTEGER) AS band, count(*) AS n_users, avg(coalesce(h.hits, 0) / e.x) AS score
FROM evaluated e LEFT JOIN hits h USING (user_id) JOIN t USING (user_id)
GROUP BY 1
