-- Runs of consecutive months in which a provider was paid less than 80% of what it billed.
WITH monthly AS (
  SELECT provider_name, CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS lines,
         sum(invoice_amount) AS invoiced, sum(settled_amount) AS settled
  FROM cleaned
  WHERE provider_name IS NOT NULL AND claim_date IS NOT NULL AND invoice_amount IS NOT NULL AND settled_amount IS NOT NULL
  GROUP BY 1, 2),
low AS (
  SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY provider_name ORDER BY month) AS INTEGER)) AS streak
  FROM monthly WHERE invoiced > 0 AND settled / invoiced < 0.8 - 1e-9)
SELECT provider_name, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(lines) AS BIGINT) AS lines, sum(invoiced) AS total_invoiced, sum(settled) AS total_settled
FROM low GROUP BY provider_name, streak
