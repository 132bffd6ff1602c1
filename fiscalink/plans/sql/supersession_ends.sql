-- Each manifest file followed along its supersession links to the file nobody supersedes;
-- null where the chain reaches a file superseded twice or a cycle.
WITH RECURSIVE
files AS (SELECT DISTINCT file_id FROM ledger_files),
succ AS (
  SELECT supersedes AS file_id, count(*) AS n, min(file_id) AS nxt
  FROM ledger_files WHERE supersedes IS NOT NULL GROUP BY supersedes
),
walk(start_id, cur, hops) AS (
  SELECT file_id, file_id, 0 FROM files
  UNION ALL
  SELECT w.start_id, s.nxt, w.hops + 1
  FROM walk w JOIN succ s ON s.file_id = w.cur
  WHERE s.n = 1 AND w.hops <= (SELECT count(*) FROM files)
),
reach AS (SELECT start_id, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start_id)
SELECT r.start_id AS file_id,
       CASE WHEN s.file_id IS NULL THEN r.cur END AS current_file_id,
       CAST(CASE WHEN s.file_id IS NULL THEN r.hops END AS INTEGER) AS hops
FROM reach r LEFT JOIN succ s ON s.file_id = r.cur
