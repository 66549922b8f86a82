-- Per line: the member's lines in the 90 claim days ending on its claim day.
WITH d AS (SELECT hash_invoice_no, hash_membership_no, claim_date, CAST(claim_date AS DATE) AS day FROM cleaned)
SELECT a.hash_invoice_no, a.hash_membership_no, a.claim_date,
       CASE WHEN a.hash_membership_no <> 'unknown' AND a.day IS NOT NULL THEN
           (SELECT CAST(count(*) AS BIGINT) FROM d b WHERE b.hash_membership_no = a.hash_membership_no
              AND b.day BETWEEN a.day - INTERVAL 89 DAY AND a.day) END AS claims_90d
FROM d a
