-- Distinct reviewer submissions refused for an invalid decision or an unknown claim.
SELECT DISTINCT d.decision_id, d.claim_id, d.reviewer_id, d.decision, d.notes, d.decided_at,
       CASE WHEN d.decision IS NULL OR d.decision NOT IN ('APPROVE', 'REJECT', 'ESCALATE') THEN 'invalid decision'
            ELSE 'unknown claim' END AS reason
FROM review_decisions d LEFT JOIN fraud_flags f ON d.claim_id = f.claim_id
WHERE d.decision IS NULL OR d.decision NOT IN ('APPROVE', 'REJECT', 'ESCALATE') OR f.claim_id IS NULL
