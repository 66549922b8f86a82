-- 50 equal-width bins of each model feature, counted per label value.
WITH v AS (
  UNPIVOT (SELECT CAST(proxy_fraud_label AS INTEGER) AS label, CAST(invoice_inflation_ratio AS DOUBLE) AS invoice_inflation_ratio,
    CAST(claim_lag_days AS DOUBLE) AS claim_lag_days, CAST(icd_is_vague AS DOUBLE) AS icd_is_vague,
    CAST(provider_avg_inflation AS DOUBLE) AS provider_avg_inflation, CAST(provider_claim_count AS DOUBLE) AS provider_claim_count,
    CAST(member_claim_count AS DOUBLE) AS member_claim_count, CAST(amount_vs_benchmark AS DOUBLE) AS amount_vs_benchmark,
    CAST(had_pre_audit_adjustment AS DOUBLE) AS had_pre_audit_adjustment, CAST(icd_code_missing AS DOUBLE) AS icd_code_missing
    FROM full_table) ON COLUMNS(* EXCLUDE label) INTO NAME feature VALUE x),
r AS (SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY feature),
c AS (SELECT feature, label, CAST(least(floor((x - lo) * 50 / (hi - lo)), 49) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN r USING (feature) GROUP BY 1, 2, 3),
g AS (SELECT r.*, CAST(l.range AS INTEGER) AS label, CAST(b.range AS INTEGER) AS bin FROM r, range(2) l, range(50) b)
SELECT g.feature, g.label, g.bin, lo + g.bin * (hi - lo) / 50 AS lower,
       CASE WHEN g.bin = 49 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 50 END AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS rows,
       coalesce(n, 0) / nullif(sum(coalesce(n, 0)) OVER (PARTITION BY g.feature, g.label), 0) AS share
FROM g LEFT JOIN c ON c.feature = g.feature AND c.label = g.label AND c.bin = g.bin
