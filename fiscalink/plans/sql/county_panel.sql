-- Per (year, code): distinct linked ledger lines, lines also linked to another code,
-- and their revenue and expenditure, over the linked rows of layouts B and C and the
-- layout-D linked table.
WITH l AS (
  SELECT DISTINCT year, code, file_id, line_no, revenue, expenditure
  FROM ({linked}) WHERE id_fiscal IS NOT NULL AND code IS NOT NULL
  UNION ALL
  SELECT DISTINCT year, code, file_id, line_no, revenue, expenditure
  FROM ({layout_d}) WHERE file_id IS NOT NULL AND code IS NOT NULL
),
n AS (SELECT year, file_id, line_no, count(DISTINCT code) AS codes FROM l GROUP BY year, file_id, line_no)
SELECT l.year, l.code, count(*) AS ledger_rows, count(*) FILTER (WHERE n.codes > 1) AS shared_rows,
       sum(l.revenue) AS revenue, sum(l.expenditure) AS expenditure
FROM l JOIN n ON n.year = l.year AND n.file_id = l.file_id AND n.line_no = l.line_no
GROUP BY l.year, l.code
