-- Codes whose sorted distinct county names (trimmed, empty as null) differ from the
-- code's last earlier year with a name.
WITH clean AS (
  SELECT DISTINCT code, year,
         nullif(regexp_replace(province, '^\s+|\s+$', '', 'g'), '') AS province,
         prov_code,
         nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
         nullif(regexp_replace(county, '^\s+|\s+$', '', 'g'), '') AS county
  FROM admin_codes
),
snaps AS (
  SELECT code, year, list_sort(list_distinct(list(county))) AS counties, min(province) AS province
  FROM clean GROUP BY code, year
),
hist AS (
  SELECT *, lag(year) OVER (PARTITION BY code ORDER BY year) AS prev_year,
         lag(counties) OVER (PARTITION BY code ORDER BY year) AS prev_counties
  FROM snaps WHERE len(counties) > 0
)
SELECT code, province, prev_year, year, prev_counties, counties
FROM hist WHERE prev_year IS NOT NULL AND prev_counties <> counties
