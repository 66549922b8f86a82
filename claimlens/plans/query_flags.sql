-- The first 100 HIGH flags, newest first.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, claim_id DESC) AS BIGINT) AS position,
       claim_id, is_rule_flagged, rule_flag_reasons, anomaly_score, is_ml_anomaly, overall_risk_level,
       created_at, updated_at
FROM fraud_flags WHERE overall_risk_level = 'HIGH'
ORDER BY created_at DESC, claim_id DESC LIMIT 100
