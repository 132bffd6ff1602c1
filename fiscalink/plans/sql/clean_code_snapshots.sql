-- Code list rows with text trimmed (empty becomes null), each distinct row once.
SELECT DISTINCT code, year,
       nullif(regexp_replace(province, '^\s+|\s+$', '', 'g'), '') AS province,
       prov_code,
       nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
       nullif(regexp_replace(county, '^\s+|\s+$', '', 'g'), '') AS county
FROM admin_codes
