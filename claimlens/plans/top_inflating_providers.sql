-- The ten providers with the highest mean filled inflation ratio.
SELECT CAST(row_number() OVER (ORDER BY mean_inflation DESC, provider_name) AS INTEGER) AS rank, provider_name, mean_inflation
FROM (SELECT provider_name, avg(invoice_inflation_ratio) AS mean_inflation FROM full_table
      WHERE provider_name IS NOT NULL GROUP BY provider_name)
ORDER BY mean_inflation DESC, provider_name LIMIT 10
