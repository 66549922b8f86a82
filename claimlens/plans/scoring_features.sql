-- Model features of each claim's latest save from the training claims' group statistics.
WITH f AS (
    SELECT claim_id, COALESCE(claimed_amount, 0) AS c, COALESCE(approved_amount, 0) AS a, date_from, date_claimed,
           icd_code, provider_name, benefit_code, COALESCE(substr(sha256(member_no), 1, 12), 'unknown') AS hm
    FROM latest_state),
p AS (SELECT provider_name, avg(invoice_inflation_ratio) AS pa, count(hash_claim_no) AS pc
      FROM full_table WHERE provider_name IS NOT NULL GROUP BY provider_name),
m AS (SELECT hash_membership_no, count(hash_claim_no) AS mc FROM full_table GROUP BY hash_membership_no),
b AS (SELECT benefit_code, quantile_cont(invoice_amount, 0.5) AS bench
      FROM full_table WHERE benefit_code IS NOT NULL GROUP BY benefit_code),
x AS (SELECT f.*, CASE WHEN a <> 0 THEN a WHEN c <> 0 THEN c ELSE 1 END AS base,
             COALESCE(date_claimed - date_from, 0) AS lag FROM f),
r AS (SELECT x.*, CASE WHEN base > 0 THEN c / base ELSE 1.0 END AS ratio FROM x)
SELECT r.claim_id,
       CASE WHEN ratio > 10 THEN 10.0 ELSE ratio END AS invoice_inflation_ratio,
       CAST(CASE WHEN lag < 0 THEN 0 ELSE lag END AS DOUBLE) AS claim_lag_days,
       CASE WHEN icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') THEN 1 ELSE 0 END AS icd_is_vague,
       COALESCE(p.pa, 1.0) AS provider_avg_inflation,
       CAST(COALESCE(p.pc, 1) AS BIGINT) AS provider_claim_count,
       CAST(COALESCE(m.mc, 1) AS BIGINT) AS member_claim_count,
       CASE WHEN b.bench IS NULL THEN 1.0
            WHEN b.bench = 0 THEN CASE WHEN c > 0 THEN 10.0 ELSE 1.0 END
            WHEN c / b.bench > 10 THEN 10.0 ELSE c / b.bench END AS amount_vs_benchmark,
       0 AS had_pre_audit_adjustment, 0 AS icd_code_missing
FROM r LEFT JOIN p ON r.provider_name = p.provider_name
       LEFT JOIN m ON r.hm = m.hash_membership_no
       LEFT JOIN b ON r.benefit_code = b.benefit_code
