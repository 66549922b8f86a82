-- Capped, median-filled invoice inflation ratio per cleaned claim line.
SELECT hash_invoice_no, invoice_amount, settled_amount, invoice_inflation_ratio FROM full_table
