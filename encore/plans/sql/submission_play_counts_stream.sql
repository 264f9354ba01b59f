-- Distinct submissions and latest play time per canonical (user, artist).
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
once AS (SELECT DISTINCT ON (submission_id) * FROM submissions WHERE user_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT s.user_id, coalesce(t.good_id, s.artist_id) AS artist_id, count(*) AS plays, max(s.played_at) AS last_played_at
FROM once s LEFT JOIN targets t ON s.artist_id = t.bad_id
GROUP BY 1, 2
