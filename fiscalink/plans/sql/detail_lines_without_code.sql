-- Coded-ledger detail lines whose code is null or absent from that year's code list.
SELECT file_id, line_no, year, name3, code,
       CASE WHEN code IS NULL THEN 'null_code' ELSE 'unknown_code' END AS reason
FROM coded_ledger d
WHERE name3 IS NOT NULL AND NOT regexp_matches(name3, '本级|[总合小]计')
  AND (code IS NULL OR NOT EXISTS (SELECT 1 FROM admin_codes a WHERE a.year = d.year AND a.code = d.code))
