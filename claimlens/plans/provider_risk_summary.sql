-- Risk levels of flagged claims per provider.
SELECT s.provider_name, CAST(count(*) AS BIGINT) AS flagged_claims,
       CAST(count_if(f.overall_risk_level = 'HIGH') AS BIGINT) AS high,
       CAST(count_if(f.overall_risk_level = 'MEDIUM') AS BIGINT) AS medium,
       CAST(count_if(f.overall_risk_level = 'LOW') AS BIGINT) AS low,
       CAST(count_if(f.is_rule_flagged) AS BIGINT) AS rule_flagged,
       CAST(count_if(f.is_ml_anomaly) AS BIGINT) AS ml_anomalies,
       count_if(f.overall_risk_level = 'HIGH') / count(*) AS high_share
FROM fraud_flags f JOIN latest_state s ON f.claim_id = s.claim_id
WHERE s.provider_name IS NOT NULL GROUP BY s.provider_name
