-- Shared preamble: current lines of the chosen years, hierarchy recovered, levels assigned,
-- and the codes of those years with their pools.
-- Placeholders: {years} (a parenthesised list or subquery of years),
-- {layout_b} (TRUE for layout B: headings dropped and a province level; FALSE for layout C).
cur AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY file_id, line_no) AS dup
    FROM fiscal_ledger l
    WHERE l.year IN {years}
      AND NOT EXISTS (SELECT 1 FROM ledger_files f WHERE f.supersedes = l.file_id)
  ) WHERE dup = 1
),
kept AS (
  SELECT * FROM cur
  WHERE NOT {layout_b}
     OR (name IS NOT NULL AND NOT regexp_matches(name, '上海|北京|天津|重庆|省$|自治区$'))
),
ids AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY file_id, line_no) AS id_fiscal,
         regexp_replace(name, '[^一-龥]', '', 'g') AS cname
  FROM kept
),
cityfix AS (
  SELECT *, CASE WHEN city IS NULL THEN NULL
                 ELSE coalesce(nullif(regexp_extract(cname, '^[一-龥]{{2,}}[市(地区)州盟]', 0), ''), city)
            END AS city2
  FROM ids
),
filled AS (
  SELECT *,
    last_value(province IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fprov,
    last_value(city2 IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fcity,
    TRY_CAST(regexp_replace(county_type, '^\s+|\s+$', '', 'g') AS DOUBLE) AS ctd
  FROM cityfix
),
lv AS (
  SELECT year, id_fiscal, file_id, line_no, fprov AS province, fcity AS city, cname AS name, name AS raw_name,
         CASE WHEN ctd IS NOT NULL AND NOT isnan(ctd) AND floor(ctd) = ctd THEN TRY_CAST(ctd AS INTEGER) END AS ct,
         revenue, expenditure
  FROM filled
),
levels AS (
  SELECT *,
    CASE WHEN {layout_b} AND province = city AND ct IS NULL THEN 'province'
         WHEN ct IN (3, 4) THEN 'county'
         ELSE 'city' END AS level
  FROM lv
),
codes AS (
  SELECT DISTINCT code, year, province, prov_code, city, county FROM admin_codes WHERE year IN {years}
),
pool0 AS (
  SELECT *, CASE WHEN regexp_matches(province, '北京|上海|天津|重庆') THEN 'municipal'
                 WHEN province IS NULL OR county IS NULL THEN NULL
                 WHEN regexp_matches(county, '自治县$') THEN 'autonomous'
                 WHEN regexp_matches(county, '旗$') THEN 'banner'
                 ELSE 'rest' END AS early
  FROM codes
),
pool1 AS (
  SELECT *, CASE WHEN early = 'rest' AND count(*) OVER (PARTITION BY year, early = 'rest', province, county) > 1
                 THEN 'homonym' ELSE early END AS p1
  FROM pool0
),
pools AS (
  SELECT code, year, province, prov_code, city, county,
         CASE WHEN p1 = 'rest'
                   AND count(*) OVER (PARTITION BY year, p1 = 'rest', province, substr(city, 1, 2), substr(county, 1, 2)) > 1
              THEN 'lookalike' WHEN p1 = 'rest' THEN 'plain' ELSE p1 END AS pool
  FROM pool1
),
provs AS (
  SELECT DISTINCT year, province, prov_code FROM admin_codes WHERE year IN {years}
)
