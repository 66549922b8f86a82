-- Cleaned claim lines whose claim number hash occurs on two or more lines.
SELECT c.* FROM cleaned c
WHERE c.hash_claim_no IN (SELECT hash_claim_no FROM cleaned GROUP BY hash_claim_no HAVING count(*) >= 2)
