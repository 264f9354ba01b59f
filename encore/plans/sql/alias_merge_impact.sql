-- Per alias target: remapped variant ids, rows, plays and users.
WITH t AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id)
SELECT t.good_id AS artist_id, count(DISTINCT p.artist_id) AS n_variants, count(*) AS n_rows,
       CAST(coalesce(sum(p.play_count), 0) AS BIGINT) AS plays, count(DISTINCT p.user_id) AS users
FROM artist_plays p JOIN t ON p.artist_id = t.bad_id AND t.good_id <> t.bad_id
GROUP BY t.good_id
