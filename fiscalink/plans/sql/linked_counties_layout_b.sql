-- Linked county rows of layout-B years, stage by stage: each stage sees only the county
-- rows no earlier stage claimed; corrections are applied in the last stage.
-- Ends with {final}, a SELECT over the CTEs (``linked`` by default).
WITH
{preamble},
county AS (
  SELECT l.year, l.id_fiscal, l.file_id, l.line_no, p.province, p.prov_code, l.city, l.name, l.raw_name,
         l.ct AS county_type, l.revenue, l.expenditure
  FROM levels l JOIN provs p ON p.year = l.year AND substr(p.province, 1, 2) = substr(l.province, 1, 2)
  WHERE l.level = 'county'
),
muni AS (SELECT * FROM county WHERE regexp_matches(province, '北京|上海|天津|重庆')),
s0 AS (
  SELECT m.year, m.province, m.prov_code, c.city, c.county, c.code, m.id_fiscal, m.file_id, m.line_no,
         m.name, m.county_type, NULL::VARCHAR AS city_fiscal, m.revenue, m.expenditure, 0 AS match_stage, m.raw_name
  FROM muni m LEFT JOIN (SELECT * FROM pools WHERE pool = 'municipal') c
    ON c.year = m.year AND c.province = m.province AND c.prov_code = m.prov_code
   AND regexp_replace(c.county, '[市县区]$', '') IS NOT DISTINCT FROM regexp_replace(m.name, '[市县区]$', '')
),
r1 AS (SELECT * FROM county WHERE NOT regexp_matches(province, '北京|上海|天津|重庆')),
s1 AS (
  SELECT c.year, c.province, c.prov_code, c.city, c.county, c.code, r.id_fiscal, r.file_id, r.line_no,
         r.name, r.county_type, NULL::VARCHAR AS city_fiscal, r.revenue, r.expenditure, 1 AS match_stage, r.raw_name
  FROM (SELECT * FROM pools WHERE pool = 'autonomous') c LEFT JOIN r1 r
    ON c.year = r.year AND c.province = r.province AND c.prov_code = r.prov_code
   AND substr(c.county, 1, 2) IS NOT DISTINCT FROM substr(r.name, 1, 2)
),
r2 AS (SELECT * FROM r1 WHERE NOT EXISTS (SELECT 1 FROM s1 WHERE s1.year = r1.year AND s1.id_fiscal = r1.id_fiscal)),
s2 AS (
  SELECT c.year, c.province, c.prov_code, c.city, c.county, c.code, r.id_fiscal, r.file_id, r.line_no,
         r.name, r.county_type, NULL::VARCHAR AS city_fiscal, r.revenue, r.expenditure, 2 AS match_stage, r.raw_name
  FROM (SELECT * FROM pools WHERE pool = 'banner') c LEFT JOIN r2 r
    ON c.year = r.year AND c.province = r.province AND c.prov_code = r.prov_code
   AND c.county IS NOT DISTINCT FROM r.name
),
r3 AS (SELECT * FROM r2 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.year = r2.year AND s2.id_fiscal = r2.id_fiscal)),
s3 AS (
  SELECT c.year, c.province, c.prov_code, c.city, c.county, c.code, r.id_fiscal, r.file_id, r.line_no,
         r.name, r.county_type, NULL::VARCHAR AS city_fiscal, r.revenue, r.expenditure, 3 AS match_stage, r.raw_name
  FROM (SELECT * FROM pools WHERE pool = 'homonym') c LEFT JOIN r3 r
    ON c.year = r.year AND c.province = r.province AND c.prov_code = r.prov_code
   AND c.county IS NOT DISTINCT FROM r.name AND c.city IS NOT DISTINCT FROM r.city
),
r4 AS (SELECT * FROM r3 WHERE NOT EXISTS (SELECT 1 FROM s3 WHERE s3.year = r3.year AND s3.id_fiscal = r3.id_fiscal)),
s4 AS (
  SELECT c.year, c.province, c.prov_code, c.city, c.county, c.code, r.id_fiscal, r.file_id, r.line_no,
         r.name, r.county_type, NULL::VARCHAR AS city_fiscal, r.revenue, r.expenditure, 4 AS match_stage, r.raw_name
  FROM (SELECT * FROM pools WHERE pool = 'lookalike') c LEFT JOIN r4 r
    ON c.year = r.year AND c.province = r.province AND c.prov_code = r.prov_code
   AND c.county IS NOT DISTINCT FROM r.name
   AND substr(c.city, 1, 2) IS NOT DISTINCT FROM substr(r.city, 1, 2)
),
r5 AS (SELECT * FROM r4 WHERE NOT EXISTS (SELECT 1 FROM s4 WHERE s4.year = r4.year AND s4.id_fiscal = r4.id_fiscal)),
s5 AS (
  SELECT c.year, c.province, c.prov_code, c.city, c.county, c.code, r.id_fiscal, r.file_id, r.line_no,
         r.name, r.county_type, NULL::VARCHAR AS city_fiscal, r.revenue, r.expenditure, 5 AS match_stage, r.raw_name
  FROM (SELECT * FROM pools WHERE pool = 'plain') c JOIN r5 r
    ON c.year = r.year AND c.province = r.province AND c.prov_code = r.prov_code
   AND c.county IS NOT DISTINCT FROM r.name
   AND substr(c.city, 1, 2) IS NOT DISTINCT FROM substr(r.city, 1, 2)
),
r6 AS (
  SELECT r.*, coalesce(a.county, r.name) AS target
  FROM r5 r LEFT JOIN name_aliases a ON a.name IS NOT DISTINCT FROM r.name
  WHERE NOT EXISTS (SELECT 1 FROM s5 WHERE s5.year = r.year AND s5.id_fiscal = r.id_fiscal)
),
s6 AS (
  SELECT r.year, r.province, r.prov_code, coalesce(c.city, r.city) AS city, coalesce(c.county, r.target) AS county,
         c.code, r.id_fiscal, r.file_id, r.line_no, r.name, r.county_type, r.city AS city_fiscal,
         r.revenue, r.expenditure, 6 AS match_stage, r.raw_name
  FROM r6 r LEFT JOIN (SELECT * FROM pools WHERE pool = 'plain') c
    ON c.year = r.year AND c.province = r.province AND c.prov_code = r.prov_code
   AND c.county IS NOT DISTINCT FROM r.target
),
linked AS (
  SELECT * FROM s0 UNION ALL SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3
  UNION ALL SELECT * FROM s4 UNION ALL SELECT * FROM s5 UNION ALL SELECT * FROM s6
)
{final}
