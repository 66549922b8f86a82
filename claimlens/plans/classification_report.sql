-- Per-class and averaged precision, recall, F1 and support of the adjustment flag.
WITH c AS (
    SELECT count_if(proxy_fraud_label = 0 AND had_pre_audit_adjustment = 0) AS tn,
           count_if(proxy_fraud_label = 0 AND had_pre_audit_adjustment = 1) AS fp,
           count_if(proxy_fraud_label = 1 AND had_pre_audit_adjustment = 0) AS fn,
           count_if(proxy_fraud_label = 1 AND had_pre_audit_adjustment = 1) AS tp
    FROM full_table),
m AS (
    SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS total,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
    FROM c)
SELECT 'Normal' AS report_row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT 'Suspicious', p1, r1, f1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0 ELSE (tn + tp) / total END, CAST(total AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', CASE WHEN total = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / total END,
                 CASE WHEN total = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / total END,
                 CASE WHEN total = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / total END, CAST(total AS BIGINT) FROM m
