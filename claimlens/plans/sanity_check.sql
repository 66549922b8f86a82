-- Label rates by lag and inflation bucket, by three flags, and the prevalence of two flags.
WITH b AS (
    SELECT proxy_fraud_label, had_pre_audit_adjustment, icd_is_vague, icd_code_missing, is_suspicious,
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
SELECT 'bucket' AS section, 'claim_lag_days' AS feature, lag_bucket AS group_label, CAST(count(*) AS BIGINT) AS rows,
       avg(proxy_fraud_label) AS label_rate FROM b WHERE lag_bucket IS NOT NULL GROUP BY lag_bucket
UNION ALL SELECT 'bucket', 'invoice_inflation_ratio', ratio_bucket, CAST(count(*) AS BIGINT), avg(proxy_fraud_label)
FROM b WHERE ratio_bucket IS NOT NULL GROUP BY ratio_bucket
UNION ALL SELECT 'flag', 'had_pre_audit_adjustment', CAST(had_pre_audit_adjustment AS VARCHAR), CAST(count(*) AS BIGINT),
       avg(proxy_fraud_label) FROM b WHERE had_pre_audit_adjustment IS NOT NULL GROUP BY had_pre_audit_adjustment
UNION ALL SELECT 'flag', 'icd_is_vague', CAST(icd_is_vague AS VARCHAR), CAST(count(*) AS BIGINT), avg(proxy_fraud_label)
FROM b WHERE icd_is_vague IS NOT NULL GROUP BY icd_is_vague
UNION ALL SELECT 'flag', 'icd_code_missing', CAST(icd_code_missing AS VARCHAR), CAST(count(*) AS BIGINT), avg(proxy_fraud_label)
FROM b WHERE icd_code_missing IS NOT NULL GROUP BY icd_code_missing
UNION ALL SELECT 'prevalence', 'is_suspicious', 'all', CAST(count(*) AS BIGINT), avg(is_suspicious)
FROM b WHERE is_suspicious IN (0, 1)
UNION ALL SELECT 'prevalence', 'icd_is_vague', 'all', CAST(count(*) AS BIGINT), avg(icd_is_vague)
FROM b WHERE icd_is_vague IN (0, 1)
