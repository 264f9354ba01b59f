WITH heaviest AS (SELECT user_id FROM artist_plays GROUP BY user_id HAVING sum(play_count) IS NOT NULL ORDER BY sum(play_count) DESC, user_id LIMIT 50),
plays AS (SELECT * FROM artist_plays WHERE play_count IS NOT NULL AND user_id IN (FROM heaviest)),
targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
direct AS (SELECT * FROM targets WHERE bad_id IN (SELECT artist_id FROM plays)),
aliases AS (FROM direct UNION SELECT * FROM targets WHERE bad_id IN (SELECT good_id FROM direct)),
ids AS (SELECT artist_id FROM plays UNION SELECT bad_id FROM aliases UNION SELECT good_id FROM aliases)
SELECT 'plays' AS file, user_id || ' ' || artist_id || ' ' || play_count AS line FROM plays
UNION ALL SELECT 'aliases', bad_id || chr(9) || good_id FROM aliases
UNION ALL
SELECT 'artists', artist_id || chr(9) || translate(max(artist_name), chr(9) || chr(13) || chr(10), '   ')
FROM artist_catalog WHERE artist_id IN (FROM ids) GROUP BY artist_id HAVING max(artist_name) IS NOT NULL
