-- Route per flag and queue position of the claims sent to review.
SELECT claim_id, overall_risk_level,
       CASE WHEN overall_risk_level = 'LOW' THEN 'auto_clear' ELSE 'review' END AS route,
       CASE WHEN overall_risk_level = 'LOW' THEN NULL ELSE CAST(row_number() OVER (
           PARTITION BY overall_risk_level = 'LOW'
           ORDER BY CASE overall_risk_level WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END,
                    anomaly_score ASC NULLS LAST, claim_id) AS BIGINT) END AS queue_position
FROM fraud_flags
