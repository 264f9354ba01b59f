-- Snapshot sums plus distinct submissions per canonical (user, artist).
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
snap AS (
  SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count AS n
  FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id WHERE p.play_count IS NOT NULL),
once AS (SELECT DISTINCT ON (submission_id) * FROM submissions WHERE user_id IS NOT NULL AND artist_id IS NOT NULL),
sub AS (SELECT s.user_id, coalesce(t.good_id, s.artist_id) AS artist_id, 1 AS n FROM once s LEFT JOIN targets t ON s.artist_id = t.bad_id)
SELECT user_id, artist_id, CAST(sum(n) AS BIGINT) AS play_count FROM (SELECT * FROM snap UNION ALL SELECT * FROM sub) GROUP BY user_id, artist_id
