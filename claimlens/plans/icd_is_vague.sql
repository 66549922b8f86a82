-- Catch-all ICD code flag per cleaned claim line.
SELECT hash_invoice_no, icd_code, icd_is_vague FROM full_table
