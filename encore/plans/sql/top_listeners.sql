-- The three users with the largest totals, ties to the lower id.
WITH s AS (
  SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total_plays, count(*) AS n_rows,
         CAST(CAST(sum(play_count) AS BIGINT) // count(*) AS BIGINT) AS mean_plays
  FROM artist_plays WHERE play_count IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, user_id) AS INTEGER) AS rank, *
FROM s ORDER BY total_plays DESC, user_id LIMIT 3
