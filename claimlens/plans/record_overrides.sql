-- Accepted override records: valid decisions on claims that have a flag.
SELECT DISTINCT d.decision_id, d.claim_id, f.overall_risk_level AS original_risk_level,
       d.decision AS reviewer_decision, d.reviewer_id, d.notes, d.decided_at AS created_at
FROM review_decisions d JOIN fraud_flags f ON d.claim_id = f.claim_id
WHERE d.decision IN ('APPROVE', 'REJECT', 'ESCALATE')
