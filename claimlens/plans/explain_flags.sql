-- One-line reason per flag.
SELECT claim_id,
       CASE WHEN len(rule_flag_reasons) > 0 THEN array_to_string(list_transform(rule_flag_reasons, lambda r: r.name), '; ')
            WHEN anomaly_score IS NULL THEN NULL
            WHEN anomaly_score < 0 AND round(CAST(anomaly_score AS DECIMAL(38, 12)), 3) = 0 THEN 'Anomaly score: -0.000'
            ELSE 'Anomaly score: ' || printf('%.3f', round(CAST(anomaly_score AS DECIMAL(38, 12)), 3)) END AS explanation
FROM fraud_flags
