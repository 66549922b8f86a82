-- Member line count per cleaned claim line.
SELECT hash_invoice_no, hash_membership_no, member_claim_count FROM full_table
