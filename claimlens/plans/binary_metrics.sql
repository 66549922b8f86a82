-- Precision, recall and F1 of the adjustment flag against the proxy label, half-even to 4 places.
WITH c AS (
    SELECT count_if(proxy_fraud_label = 0 AND had_pre_audit_adjustment = 1) AS fp,
           count_if(proxy_fraud_label = 1 AND had_pre_audit_adjustment = 0) AS fn,
           count_if(proxy_fraud_label = 1 AND had_pre_audit_adjustment = 1) AS tp
    FROM full_table)
SELECT round_even(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
       round_even(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
       round_even(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1
FROM c
