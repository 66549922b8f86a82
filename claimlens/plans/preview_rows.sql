-- The first five cleaned claim lines in the stable preview order.
SELECT * FROM cleaned
ORDER BY hash_invoice_no NULLS FIRST, hash_claim_no NULLS FIRST, claim_date NULLS FIRST, invoice_amount NULLS FIRST
LIMIT 5
