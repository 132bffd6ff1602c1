-- Coded-ledger lines marked summary (own level, totals, subtotals) or detail.
SELECT file_id, line_no, name3, code,
       CASE WHEN regexp_matches(name3, '本级|[总合小]计') THEN 'summary'
            WHEN name3 IS NOT NULL THEN 'detail' END AS kind
FROM coded_ledger
