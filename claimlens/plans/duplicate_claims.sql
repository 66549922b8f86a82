-- Lines sharing a claim number, repeated numbers and numbers billed with several amounts.
WITH k AS (SELECT hash_claim_no, count(*) AS n, count(DISTINCT invoice_amount) AS amounts FROM cleaned GROUP BY hash_claim_no)
SELECT CAST(COALESCE(sum(CASE WHEN n >= 2 THEN n END), 0) AS BIGINT) AS rows_sharing,
       CAST(count_if(hash_claim_no <> 'unknown' AND n >= 2) AS BIGINT) AS repeated_numbers,
       CAST(count_if(hash_claim_no <> 'unknown' AND amounts > 1) AS BIGINT) AS multi_amount_numbers
FROM k
