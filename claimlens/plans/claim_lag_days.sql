-- Floored, median-filled filing lag per cleaned claim line.
SELECT hash_invoice_no, service_date, claim_date, claim_lag_days FROM full_table
