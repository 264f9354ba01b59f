-- One row per misspelt id with its repeats, targets, self-map, chain and catalog flags.
WITH k AS (
  SELECT bad_id, count(*) AS n_rows, count(DISTINCT good_id) AS n_targets, max(good_id) AS good_id
  FROM artist_aliases GROUP BY bad_id)
SELECT k.bad_id, k.n_rows, k.n_targets, k.good_id,
       k.good_id = k.bad_id AS is_self_map,
       k.good_id <> k.bad_id AND k.good_id IN (SELECT bad_id FROM artist_aliases) AS is_chain,
       k.good_id IN (SELECT artist_id FROM artist_catalog) AS target_in_catalog
FROM k
