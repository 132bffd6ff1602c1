-- One row per (file_id, line_no) of files nobody supersedes, with the file's year and
-- arrival time.
SELECT l.file_id, l.line_no, f.year, l.province, l.city, l.name, l.county_type, l.revenue, l.expenditure,
       l.source_id, l.remark, f.received_at
FROM (SELECT DISTINCT ON (file_id, line_no) * FROM fiscal_ledger) l
JOIN ledger_files f ON f.file_id = l.file_id
WHERE NOT EXISTS (SELECT 1 FROM ledger_files s WHERE s.supersedes = l.file_id)
