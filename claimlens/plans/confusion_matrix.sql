-- Confusion counts of the adjustment flag against the proxy label.
WITH c AS (
    SELECT CAST(count_if(proxy_fraud_label = 0 AND had_pre_audit_adjustment = 0) AS BIGINT) AS tn,
           CAST(count_if(proxy_fraud_label = 0 AND had_pre_audit_adjustment = 1) AS BIGINT) AS fp,
           CAST(count_if(proxy_fraud_label = 1 AND had_pre_audit_adjustment = 0) AS BIGINT) AS fn,
           CAST(count_if(proxy_fraud_label = 1 AND had_pre_audit_adjustment = 1) AS BIGINT) AS tp
    FROM full_table)
SELECT tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS matrix FROM c
