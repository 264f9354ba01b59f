-- Follow each misspelt id's largest target until a terminal id; cycles give NULLs.
WITH RECURSIVE t AS (SELECT bad_id, max(good_id) AS good_id FROM artist_aliases GROUP BY bad_id),
n AS (SELECT count(*) AS c FROM t),
walk AS (
  SELECT bad_id AS start, bad_id AS cur, 0 AS hops FROM t
  UNION ALL
  SELECT w.start, t.good_id, w.hops + 1
  FROM walk w JOIN t ON w.cur = t.bad_id AND t.good_id <> t.bad_id
  WHERE w.hops <= (SELECT c FROM n)),
last AS (SELECT start, max(hops) AS hops FROM walk GROUP BY start)
SELECT l.start AS bad_id,
       CASE WHEN l.hops > (SELECT c FROM n) THEN NULL ELSE w.cur END AS final_id,
       CASE WHEN l.hops > (SELECT c FROM n) THEN NULL ELSE CAST(l.hops AS INTEGER) END AS hops,
       l.hops > (SELECT c FROM n) AS in_cycle
FROM last l JOIN walk w ON w.start = l.start AND w.hops = l.hops
