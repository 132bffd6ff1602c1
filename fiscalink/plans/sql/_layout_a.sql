-- Shared preamble for layout A: current lines of {year}, headings dropped, city taken
-- from totals, type defaulting to 4, parents filled down, summary rows labelled and the
-- remaining rows split into city and county level by name; codes split by occurrence.
cur AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY file_id, line_no) AS dup
    FROM fiscal_ledger l
    WHERE l.year = {year}
      AND NOT EXISTS (SELECT 1 FROM ledger_files f WHERE f.supersedes = l.file_id)
  ) WHERE dup = 1
),
prep AS (
  SELECT *,
    CASE WHEN city IS NOT NULL THEN regexp_replace(name, '(小计|合计|总计)$', '') END AS city1,
    TRY_CAST(regexp_replace(county_type, '^\s+|\s+$', '', 'g') AS DOUBLE) AS ctd
  FROM cur
  WHERE name IS NOT NULL AND NOT regexp_matches(name, '上海|北京|天津|省$|自治区$')
),
filled AS (
  SELECT *,
    coalesce(CASE WHEN ctd IS NOT NULL AND NOT isnan(ctd) AND floor(ctd) = ctd THEN TRY_CAST(ctd AS INTEGER) END, 4) AS ct,
    last_value(province IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fprov,
    last_value(city1 IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fcity
  FROM prep
),
flagged AS (
  SELECT *, coalesce(ct <> 3 AND regexp_matches(fcity, '(县级)$|(盟市)$'), FALSE) AS is_summary FROM filled
),
summary_rows AS (
  SELECT file_id, line_no, source_id, fprov AS province, fprov AS city, name,
         ['A', 'B', 'C'][((row_number() OVER (PARTITION BY year ORDER BY file_id, line_no)) - 1) % 3 + 1] AS label,
         revenue, expenditure
  FROM flagged WHERE is_summary
),
split AS (
  SELECT *, CASE WHEN regexp_matches(name, '计$|级$') THEN 'city' ELSE 'county' END AS level
  FROM flagged WHERE NOT is_summary
),
levels_a AS (
  SELECT file_id, line_no, source_id,
         CASE WHEN level = 'county' THEN substr(fprov, 1, 2) ELSE fprov END AS province,
         CASE WHEN level = 'county' AND substr(fprov, 1, 2) IN ('北京', '上海', '天津')
              THEN substr(fprov, 1, 2) || '市' ELSE fcity END AS city,
         name, ct AS county_type, revenue, expenditure, level
  FROM split
),
occurrences AS (
  SELECT code, province, prov_code, city, county,
         CASE WHEN rn = 1 THEN 'first' ELSE 'later' END AS occurrence,
         rn = 1 AND coalesce(contains(county, '自治县'), FALSE) AS autonomous,
         rn = 1 AND coalesce(contains(county, '旗'), FALSE) AS banner
  FROM (
    SELECT *, row_number() OVER (PARTITION BY county ORDER BY code, county NULLS FIRST, province NULLS FIRST,
                                 prov_code, city NULLS FIRST) AS rn
    FROM admin_codes WHERE year = {year}
  )
),
paired AS (
  SELECT l.file_id, l.line_no, l.source_id, p.province, p.prov_code, l.city, l.name, l.county_type
  FROM levels_a l
  JOIN (SELECT DISTINCT province, prov_code FROM admin_codes) p ON substr(p.province, 1, 2) = l.province
  WHERE l.level = 'county'
)
