-- Every canonical play with its md5 bucket split label.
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
  FROM bucketed)
SELECT split, user_id, artist_id, play_count FROM split
