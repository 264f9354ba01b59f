WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
plays AS (
    SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
    FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
    WHERE p.play_count IS NOT NULL
),
pairs AS (
    SELECT DISTINCT user_id, artist_id, ('0x' || substr(md5('13:' || user_id || ':' || artist_id), 1, 8))::BIGINT AS h FROM plays
),
numbered AS (
    SELECT user_id, artist_id, row_number() OVER (PARTITION BY user_id ORDER BY h, artist_id) AS r, count(*) OVER (PARTITION BY user_id) AS m
    FROM pairs
)
SELECT CASE WHEN 10 * r - 5 < 4 * m THEN 'train' WHEN 10 * r - 5 < 8 * m THEN 'validation' ELSE 'test' END AS split,
    user_id, artist_id, play_count
FROM plays JOIN numbered USING (user_id, artist_id)
