-- Stored and recomputed risk level per flagged claim.
SELECT claim_id, overall_risk_level AS stored,
       CASE WHEN COALESCE(is_rule_flagged, FALSE) AND COALESCE(is_ml_anomaly, FALSE) THEN 'HIGH'
            WHEN COALESCE(is_rule_flagged, FALSE) OR COALESCE(is_ml_anomaly, FALSE)
                 OR COALESCE(anomaly_score < -0.1, FALSE) THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM fraud_flags
