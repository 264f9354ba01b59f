-- Per UTC play day and canonical artist: distinct submissions and distinct listeners.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
rows AS (
  SELECT CAST(timezone('UTC', s.played_at) AS DATE) AS day, coalesce(t.good_id, s.artist_id) AS artist_id, s.submission_id, s.user_id
  FROM submissions s LEFT JOIN targets t ON s.artist_id = t.bad_id
  WHERE s.played_at IS NOT NULL AND s.artist_id IS NOT NULL)
SELECT day, artist_id, count(DISTINCT submission_id) AS plays, count(DISTINCT user_id) AS listeners FROM rows GROUP BY 1, 2
