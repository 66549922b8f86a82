-- The ten largest signed pre-audit adjustments.
SELECT CAST(row_number() OVER (ORDER BY amount_adjustment DESC, hash_invoice_no, hash_claim_no) AS INTEGER) AS rank,
       hash_claim_no, service, invoice_amount, inv_amount, settled_amount, status, notes, amount_adjustment
FROM cleaned WHERE amount_adjustment IS NOT NULL
ORDER BY amount_adjustment DESC, hash_invoice_no, hash_claim_no LIMIT 10
