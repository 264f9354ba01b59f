-- Raw rows stored at least twice, NULL counts compared as equal.
SELECT user_id, artist_id, play_count, count(*) AS copies
FROM artist_plays GROUP BY user_id, artist_id, play_count HAVING count(*) >= 2
