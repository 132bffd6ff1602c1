-- Every code of {year} with each coded-ledger detail line carrying it; codes without one once.
WITH codes AS (
  SELECT DISTINCT code, year, province, prov_code, city, county FROM admin_codes WHERE year = {year}
),
detail AS (
  SELECT DISTINCT ON (file_id, line_no) * FROM coded_ledger
  WHERE year = {year} AND name3 IS NOT NULL AND NOT regexp_matches(name3, '本级|[总合小]计')
)
SELECT c.code, c.year, c.province, c.prov_code, c.city, c.county,
       d.file_id, d.line_no, d.name3, d.revenue, d.expenditure
FROM codes c LEFT JOIN detail d ON d.code = c.code
