-- Manifest files against the loaded ledger and coded-ledger rows.
WITH lines AS (
  SELECT file_id, line_no FROM fiscal_ledger UNION ALL SELECT file_id, line_no FROM coded_ledger
),
loaded AS (
  SELECT file_id, count(*) AS loaded_rows, count(DISTINCT line_no) AS distinct_lines FROM lines GROUP BY file_id
),
sup AS (SELECT DISTINCT supersedes AS file_id FROM ledger_files WHERE supersedes IS NOT NULL)
SELECT f.file_id, f.year, f.layout, f.row_count AS expected_rows,
       coalesce(l.loaded_rows, 0) AS loaded_rows,
       coalesce(l.distinct_lines, 0) AS distinct_lines,
       CASE WHEN coalesce(l.distinct_lines, 0) > 0 THEN l.loaded_rows // l.distinct_lines ELSE 0 END AS times_loaded,
       f.row_count - coalesce(l.distinct_lines, 0) AS missing_lines,
       s.file_id IS NOT NULL AS superseded
FROM ledger_files f
LEFT JOIN loaded l ON l.file_id = f.file_id
LEFT JOIN sup s ON s.file_id = f.file_id
