-- Ten artists with most listeners, then most plays, then lower id.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
plays AS (
  SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
  FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
  WHERE p.play_count IS NOT NULL),
names AS (SELECT artist_id, max(artist_name) AS artist_name FROM artist_catalog GROUP BY artist_id),
a AS (SELECT artist_id, count(DISTINCT user_id) AS listeners, CAST(sum(play_count) AS BIGINT) AS total_plays
      FROM plays GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, total_plays DESC, artist_id) AS INTEGER) AS rank,
       a.artist_id, n.artist_name, a.listeners, a.total_plays
FROM a LEFT JOIN names n USING (artist_id)
ORDER BY listeners DESC, total_plays DESC, artist_id LIMIT 10
