-- Members with two or more claim numbers for one service day.
WITH lines AS (
  SELECT hash_membership_no, CAST(service_date AS DATE) AS service_day, hash_claim_no, provider_name, invoice_amount
  FROM cleaned
  WHERE service_date IS NOT NULL AND service_date_invalid = 0 AND hash_membership_no <> 'unknown' AND hash_claim_no <> 'unknown'),
shared AS (
  SELECT DISTINCT hash_membership_no, service_day FROM lines WHERE provider_name IS NOT NULL
  GROUP BY hash_membership_no, service_day, provider_name HAVING count(DISTINCT hash_claim_no) >= 2)
SELECT l.hash_membership_no, l.service_day, count(DISTINCT l.hash_claim_no) AS claims, count(*) AS lines,
       count(DISTINCT l.provider_name) AS providers, bool_or(s.service_day IS NOT NULL) AS same_provider,
       sum(l.invoice_amount) AS total_invoiced
FROM lines l LEFT JOIN shared s ON l.hash_membership_no = s.hash_membership_no AND l.service_day = s.service_day
GROUP BY l.hash_membership_no, l.service_day HAVING count(DISTINCT l.hash_claim_no) >= 2
