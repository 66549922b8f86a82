-- Correlation with the label and mean per label value of each model feature.
WITH s AS (
    UNPIVOT (SELECT proxy_fraud_label, CAST(COLUMNS(['invoice_inflation_ratio', 'claim_lag_days', 'icd_is_vague',
             'provider_avg_inflation', 'provider_claim_count', 'member_claim_count', 'amount_vs_benchmark',
             'had_pre_audit_adjustment', 'icd_code_missing']) AS DOUBLE) FROM full_table)
    ON COLUMNS(* EXCLUDE (proxy_fraud_label)) INTO NAME feature VALUE x)
SELECT feature,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(proxy_fraud_label) > 0 THEN corr(x, proxy_fraud_label) END AS correlation,
       avg(CASE WHEN proxy_fraud_label = 0 THEN x END) AS mean_normal,
       avg(CASE WHEN proxy_fraud_label = 1 THEN x END) AS mean_suspicious
FROM s GROUP BY feature
