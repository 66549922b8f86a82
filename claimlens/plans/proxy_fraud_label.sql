-- The proxy fraud label per cleaned claim line.
SELECT hash_invoice_no, is_suspicious, proxy_fraud_label FROM full_table
