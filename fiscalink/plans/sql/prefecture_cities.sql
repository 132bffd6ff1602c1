-- City cells replaced by the longest prefecture prefix of the cleaned name, if any.
SELECT file_id, line_no, city, name,
       CASE WHEN city IS NULL THEN NULL
            ELSE coalesce(nullif(regexp_extract(regexp_replace(name, '[^一-龥]', '', 'g'),
                                                '^[一-龥]{2,}[市(地区)州盟]', 0), ''), city)
       END AS new_city
FROM fiscal_ledger
