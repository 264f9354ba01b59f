-- One-row share of plays that reach a non-empty catalog name.
WITH targets AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
plays AS (
  SELECT p.user_id, coalesce(t.good_id, p.artist_id) AS artist_id, p.play_count
  FROM artist_plays p LEFT JOIN targets t ON p.artist_id = t.bad_id
  WHERE p.play_count IS NOT NULL),
names AS (SELECT artist_id, max(artist_name) AS artist_name FROM artist_catalog GROUP BY artist_id)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE n.artist_name IS NOT NULL AND n.artist_name <> '') AS n_named,
       CAST(sum(play_count) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(play_count) FILTER (WHERE n.artist_name IS NOT NULL AND n.artist_name <> ''),
                     CASE WHEN count(*) > 0 THEN 0 END) AS BIGINT) AS named_plays,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.artist_name IS NOT NULL AND n.artist_name <> '') / count(*) END AS named_share
FROM plays p LEFT JOIN names n USING (artist_id)
