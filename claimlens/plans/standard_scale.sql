-- The nine features standardised with their means and population deviations (0 deviation as 1).
WITH s AS (
    SELECT avg(invoice_inflation_ratio) AS m1, stddev_pop(invoice_inflation_ratio) AS s1,
           avg(claim_lag_days) AS m2, stddev_pop(claim_lag_days) AS s2,
           avg(icd_is_vague) AS m3, stddev_pop(icd_is_vague) AS s3,
           avg(provider_avg_inflation) AS m4, stddev_pop(provider_avg_inflation) AS s4,
           avg(provider_claim_count) AS m5, stddev_pop(provider_claim_count) AS s5,
           avg(member_claim_count) AS m6, stddev_pop(member_claim_count) AS s6,
           avg(amount_vs_benchmark) AS m7, stddev_pop(amount_vs_benchmark) AS s7,
           avg(had_pre_audit_adjustment) AS m8, stddev_pop(had_pre_audit_adjustment) AS s8,
           avg(icd_code_missing) AS m9, stddev_pop(icd_code_missing) AS s9
    FROM full_table)
SELECT (invoice_inflation_ratio - m1) / CASE WHEN s1 = 0 OR s1 IS NULL THEN 1 ELSE s1 END AS invoice_inflation_ratio,
       (claim_lag_days - m2) / CASE WHEN s2 = 0 OR s2 IS NULL THEN 1 ELSE s2 END AS claim_lag_days,
       (icd_is_vague - m3) / CASE WHEN s3 = 0 OR s3 IS NULL THEN 1 ELSE s3 END AS icd_is_vague,
       (provider_avg_inflation - m4) / CASE WHEN s4 = 0 OR s4 IS NULL THEN 1 ELSE s4 END AS provider_avg_inflation,
       (provider_claim_count - m5) / CASE WHEN s5 = 0 OR s5 IS NULL THEN 1 ELSE s5 END AS provider_claim_count,
       (member_claim_count - m6) / CASE WHEN s6 = 0 OR s6 IS NULL THEN 1 ELSE s6 END AS member_claim_count,
       (amount_vs_benchmark - m7) / CASE WHEN s7 = 0 OR s7 IS NULL THEN 1 ELSE s7 END AS amount_vs_benchmark,
       (had_pre_audit_adjustment - m8) / CASE WHEN s8 = 0 OR s8 IS NULL THEN 1 ELSE s8 END AS had_pre_audit_adjustment,
       (icd_code_missing - m9) / CASE WHEN s9 = 0 OR s9 IS NULL THEN 1 ELSE s9 END AS icd_code_missing,
       proxy_fraud_label
FROM full_table CROSS JOIN s
