-- Stand-in top five per user, mapped once through the aliases and named.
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
needs AS (SELECT user_id, 5 AS k FROM train_users),
allitems AS (SELECT artist_id FROM train_artists),
recs AS (
  SELECT u.user_id, c.artist_id, CAST((u.user_id % 11 - 5) * (c.artist_id % 11 - 5) + (u.user_id % 13 - 6) * (c.artist_id % 13 - 6)
       + (u.user_id % 17 - 8) * (c.artist_id % 17 - 8) + (u.user_id % 19 - 9) * (c.artist_id % 19 - 9) AS DOUBLE) AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY (u.user_id % 11 - 5) * (c.artist_id % 11 - 5) + (u.user_id % 13 - 6) * (c.artist_id % 13 - 6)
       + (u.user_id % 17 - 8) * (c.artist_id % 17 - 8) + (u.user_id % 19 - 9) * (c.artist_id % 19 - 9) DESC, c.artist_id) - 1 AS position
  FROM needs u, allitems c),
names AS (SELECT artist_id, max(artist_name) AS artist_name FROM artist_catalog GROUP BY artist_id)
SELECT r.user_id, CAST(r.position AS INTEGER) AS position, r.artist_id, coalesce(t.good_id, r.artist_id) AS name_id, n.artist_name
FROM recs r LEFT JOIN targets t ON t.bad_id = r.artist_id LEFT JOIN names n ON n.artist_id = coalesce(t.good_id, r.artist_id)
WHERE r.position < 5
