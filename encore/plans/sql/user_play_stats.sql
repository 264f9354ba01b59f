-- Per user: total, counted rows and floor mean over non-NULL counts.
SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total_plays, count(*) AS n_rows,
       CAST(CAST(sum(play_count) AS BIGINT) // count(*) AS BIGINT) AS mean_plays
FROM artist_plays WHERE play_count IS NOT NULL GROUP BY user_id
