-- Claims of both snapshots whose risk level differs.
SELECT claim_id, e.overall_risk_level AS old_risk_level, f.overall_risk_level AS new_risk_level, f.updated_at
FROM earlier_flags e JOIN fraud_flags f USING (claim_id) WHERE e.overall_risk_level <> f.overall_risk_level
