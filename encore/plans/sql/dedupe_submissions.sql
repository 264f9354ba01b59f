-- One row per submission id, then one per play (earliest received, ties to smaller id).
WITH once AS (SELECT DISTINCT ON (submission_id) * FROM submissions),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, artist_id, artist_name, track_title, played_at
                               ORDER BY received_at, submission_id) AS rn
  FROM once WHERE user_id IS NOT NULL AND played_at IS NOT NULL)
SELECT submission_id, user_id, artist_id, artist_name, track_title, played_at, received_at, client FROM keyed WHERE rn = 1
UNION ALL
SELECT submission_id, user_id, artist_id, artist_name, track_title, played_at, received_at, client
FROM once WHERE user_id IS NULL OR played_at IS NULL
