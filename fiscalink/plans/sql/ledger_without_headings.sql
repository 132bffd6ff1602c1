-- Ledger rows that are not headings: raw name present, naming no municipality and not
-- ending in 省 or 自治区 (layout B rule), unchanged.
SELECT file_id, line_no, year, province, city, name, county_type, revenue, expenditure
FROM fiscal_ledger
WHERE name IS NOT NULL AND NOT regexp_matches(name, '上海|北京|天津|重庆|省$|自治区$')
