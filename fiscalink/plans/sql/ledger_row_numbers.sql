-- Dense 1-based row numbers per year in (file_id, line_no) order, each line once.
SELECT year, file_id, line_no, row_number() OVER (PARTITION BY year ORDER BY file_id, line_no) AS id_fiscal
FROM (SELECT DISTINCT ON (file_id, line_no) * FROM fiscal_ledger)
