-- Enabled rules of rule_settings over each claim's scoring features, latest claimed amount and ICD code.
WITH fields AS (
    SELECT s.*, COALESCE(l.claimed_amount, 0) AS claimed_amount, l.icd_code
    FROM claim_fields s JOIN latest_state l USING (claim_id)),
rules AS (
    SELECT * FROM rule_settings
    WHERE enabled AND operator IN ('greater_than', 'in_list')
      AND field IN ('invoice_inflation_ratio', 'claim_lag_days', 'icd_is_vague', 'provider_avg_inflation',
                    'provider_claim_count', 'member_claim_count', 'amount_vs_benchmark',
                    'had_pre_audit_adjustment', 'icd_code_missing', 'claimed_amount', 'icd_code')),
hits AS (
    SELECT f.claim_id, r.rule_id, r.rule_name
    FROM fields f CROSS JOIN rules r
    WHERE CASE WHEN r.operator = 'greater_than' THEN
              COALESCE(CASE r.field
                  WHEN 'invoice_inflation_ratio' THEN f.invoice_inflation_ratio
                  WHEN 'claim_lag_days' THEN f.claim_lag_days
                  WHEN 'icd_is_vague' THEN f.icd_is_vague
                  WHEN 'provider_avg_inflation' THEN f.provider_avg_inflation
                  WHEN 'provider_claim_count' THEN f.provider_claim_count
                  WHEN 'member_claim_count' THEN f.member_claim_count
                  WHEN 'amount_vs_benchmark' THEN f.amount_vs_benchmark
                  WHEN 'had_pre_audit_adjustment' THEN f.had_pre_audit_adjustment
                  WHEN 'icd_code_missing' THEN f.icd_code_missing
                  WHEN 'claimed_amount' THEN f.claimed_amount END > r.threshold, FALSE)
          ELSE COALESCE(list_contains(r.list_values, CASE r.field WHEN 'icd_code' THEN f.icd_code END), FALSE) END)
SELECT f.claim_id, count(h.rule_id) > 0 AS is_flagged,
       COALESCE(list(h.rule_name ORDER BY h.rule_id) FILTER (WHERE h.rule_id IS NOT NULL), []) AS fired_rules
FROM fields f LEFT JOIN hits h USING (claim_id)
GROUP BY f.claim_id
