-- Provider mean of the filled inflation ratio per cleaned claim line.
SELECT hash_invoice_no, provider_name, provider_avg_inflation FROM full_table
