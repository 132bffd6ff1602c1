-- Province and city carried down within each file in line order, each line once.
SELECT file_id, line_no,
  last_value(province IGNORE NULLS) OVER w AS filled_province,
  last_value(city IGNORE NULLS) OVER w AS filled_city
FROM (SELECT DISTINCT ON (file_id, line_no) * FROM fiscal_ledger)
WINDOW w AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
