-- Decisions on the claims that each rule, and the anomaly model, had flagged.
WITH signals AS (
  SELECT DISTINCT claim_id, 'rule' AS kind, r.name AS signal
  FROM (SELECT claim_id, unnest(rule_flag_reasons) AS r FROM fraud_flags) WHERE r.name IS NOT NULL
  UNION ALL SELECT claim_id, 'model', 'anomaly model' FROM fraud_flags WHERE is_ml_anomaly)
SELECT kind, signal, count(*) AS overrides,
       CAST(count_if(reviewer_decision = 'APPROVE') AS BIGINT) AS approved,
       CAST(count_if(reviewer_decision = 'REJECT') AS BIGINT) AS rejected,
       CAST(count_if(reviewer_decision = 'ESCALATE') AS BIGINT) AS escalated,
       count_if(reviewer_decision = 'REJECT') / nullif(count_if(reviewer_decision IN ('APPROVE', 'REJECT')), 0) AS confirmed_share
FROM overrides JOIN signals USING (claim_id) GROUP BY kind, signal
