-- Provider line count per cleaned claim line (null provider gives null).
SELECT hash_invoice_no, provider_name,
       CASE WHEN provider_name IS NULL THEN NULL ELSE provider_claim_count END AS provider_claim_count
FROM full_table
