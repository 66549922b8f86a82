-- Proxy-label rate per value of three flags.
SELECT 'had_pre_audit_adjustment' AS flag, had_pre_audit_adjustment AS value, CAST(count(*) AS BIGINT) AS rows,
       avg(proxy_fraud_label) AS label_rate FROM full_table GROUP BY had_pre_audit_adjustment
UNION ALL
SELECT 'icd_is_vague', icd_is_vague, CAST(count(*) AS BIGINT), avg(proxy_fraud_label) FROM full_table GROUP BY icd_is_vague
UNION ALL
SELECT 'icd_code_missing', icd_code_missing, CAST(count(*) AS BIGINT), avg(proxy_fraud_label) FROM full_table GROUP BY icd_code_missing
