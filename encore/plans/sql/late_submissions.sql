-- Distinct submissions received over 24 hours after the play, or before it.
SELECT DISTINCT submission_id, user_id, artist_id, played_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(played_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       received_at < played_at AS is_early
FROM submissions
WHERE played_at IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(played_at) > 86400000000 OR epoch_us(received_at) < epoch_us(played_at))
