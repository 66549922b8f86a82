-- Proxy-label rate per lag bucket and per inflation bucket.
WITH b AS (
    SELECT proxy_fraud_label,
        CASE WHEN claim_lag_days >= 0 AND claim_lag_days <= 7 THEN '0-7d'
             WHEN claim_lag_days > 7 AND claim_lag_days <= 30 THEN '8-30d'
             WHEN claim_lag_days > 30 AND claim_lag_days <= 90 THEN '31-90d'
             WHEN claim_lag_days > 90 AND claim_lag_days <= 180 THEN '91-180d'
             WHEN claim_lag_days > 180 AND claim_lag_days <= 1e9 THEN '>180d' END AS lag_bucket,
        CASE WHEN invoice_inflation_ratio >= 0 AND invoice_inflation_ratio <= 1 THEN '=1'
             WHEN invoice_inflation_ratio > 1 AND invoice_inflation_ratio <= 1.5 THEN '1-1.5x'
             WHEN invoice_inflation_ratio > 1.5 AND invoice_inflation_ratio <= 3 THEN '1.5-3x'
             WHEN invoice_inflation_ratio > 3 AND invoice_inflation_ratio <= 10 THEN '>3x' END AS ratio_bucket
    FROM full_table)
SELECT 'claim_lag_days' AS feature, lag_bucket AS bucket, CAST(count(*) AS BIGINT) AS rows,
       avg(proxy_fraud_label) AS label_rate FROM b WHERE lag_bucket IS NOT NULL GROUP BY lag_bucket
UNION ALL
SELECT 'invoice_inflation_ratio', ratio_bucket, CAST(count(*) AS BIGINT), avg(proxy_fraud_label)
FROM b WHERE ratio_bucket IS NOT NULL GROUP BY ratio_bucket
