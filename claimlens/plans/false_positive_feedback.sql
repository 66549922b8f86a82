-- Approved overrides of HIGH or MEDIUM claims with score and rule flag.
SELECT o.decision_id, o.claim_id, o.original_risk_level, f.anomaly_score, f.is_rule_flagged
FROM overrides o LEFT JOIN fraud_flags f ON o.claim_id = f.claim_id
WHERE o.reviewer_decision = 'APPROVE' AND o.original_risk_level IN ('HIGH', 'MEDIUM')
