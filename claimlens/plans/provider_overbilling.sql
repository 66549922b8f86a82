-- Providers that overbill most, with line count, label rate and money totals.
SELECT CAST(row_number() OVER (ORDER BY mean_inflation DESC, rows DESC, provider_name) AS INTEGER) AS rank,
       provider_name, rows, mean_inflation, label_rate, total_invoiced, total_settled
FROM (SELECT provider_name, CAST(count(*) AS BIGINT) AS rows, avg(invoice_inflation_ratio) AS mean_inflation,
             avg(proxy_fraud_label) AS label_rate, sum(invoice_amount) AS total_invoiced,
             sum(settled_amount) AS total_settled
      FROM full_table WHERE provider_name IS NOT NULL GROUP BY provider_name)
ORDER BY mean_inflation DESC, rows DESC, provider_name LIMIT 10
