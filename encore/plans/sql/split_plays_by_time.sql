WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
subs AS (
    SELECT DISTINCT s.submission_id, s.user_id, coalesce(t.good_id, s.artist_id) AS artist_id, s.played_at,
        epoch_us(s.played_at) // 86400000000 AS day
    FROM submissions s LEFT JOIN targets t ON s.artist_id = t.bad_id
    WHERE s.user_id IS NOT NULL AND s.artist_id IS NOT NULL AND s.played_at IS NOT NULL
),
days AS (SELECT day, sum(count(*)) OVER (ORDER BY day) AS so_far, sum(count(*)) OVER () AS n FROM subs GROUP BY day),
cuts AS (
    SELECT min(day) FILTER (WHERE 10 * so_far >= 4 * n) AS c1, min(day) FILTER (WHERE 10 * so_far >= 8 * n) AS c2 FROM days
)
SELECT CASE WHEN day <= c1 THEN 'train' WHEN day <= c2 THEN 'validation' ELSE 'test' END AS split,
    user_id, artist_id, count(*) AS play_count, max(played_at) AS last_played_at
FROM subs CROSS JOIN cuts
GROUP BY ALL
