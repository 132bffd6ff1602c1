-- Type cells that are not clean integers, with their integer value and the kind of issue.
SELECT file_id, line_no, county_type, parsed,
       CASE WHEN regexp_matches(trimmed, '^-?[0-9]+$') THEN 'padded'
            WHEN parsed IS NOT NULL THEN 'fraction_zero'
            ELSE 'unparsable' END AS issue
FROM (
  SELECT *, CASE WHEN d IS NOT NULL AND NOT isnan(d) AND floor(d) = d THEN TRY_CAST(d AS INTEGER) END AS parsed
  FROM (
    SELECT *, regexp_replace(county_type, '^\s+|\s+$', '', 'g') AS trimmed,
           TRY_CAST(regexp_replace(county_type, '^\s+|\s+$', '', 'g') AS DOUBLE) AS d
    FROM fiscal_ledger
  )
)
WHERE county_type IS NOT NULL AND NOT regexp_matches(county_type, '^-?[0-9]+$')
