-- Ledger names reduced to the basic Han block U+4E00..U+9FA5.
SELECT file_id, line_no, name, regexp_replace(name, '[^一-龥]', '', 'g') AS clean_name
FROM fiscal_ledger
