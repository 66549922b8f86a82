-- Cleaned claims plus the nine model features and the proxy label (reads the cleaned claims).
WITH base AS (
    SELECT *,
        CASE WHEN settled_amount = 0 THEN NULL ELSE invoice_amount / settled_amount END AS raw_ratio,
        floor(datediff('microsecond', service_date, claim_date) / 86400000000) AS raw_lag
    FROM cleaned
),
capped AS (
    SELECT *,
        CASE WHEN raw_ratio > 10 THEN 10.0 ELSE raw_ratio END AS capped_ratio,
        CAST(CASE WHEN raw_lag < 0 THEN 0 ELSE raw_lag END AS DOUBLE) AS floored_lag
    FROM base
),
medians AS (
    SELECT quantile_cont(capped_ratio, 0.5) AS ratio_median,
           quantile_cont(floored_lag, 0.5) AS lag_median
    FROM capped
),
filled AS (
    SELECT c.*, COALESCE(c.capped_ratio, m.ratio_median) AS invoice_inflation_ratio,
           COALESCE(c.floored_lag, m.lag_median) AS claim_lag_days, m.ratio_median
    FROM capped c CROSS JOIN medians m
),
provider AS (
    SELECT provider_name, avg(invoice_inflation_ratio) AS p_avg, count(hash_claim_no) AS p_count
    FROM filled WHERE provider_name IS NOT NULL GROUP BY provider_name
),
member AS (
    SELECT hash_membership_no, count(hash_claim_no) AS m_count
    FROM filled WHERE hash_membership_no IS NOT NULL GROUP BY hash_membership_no
),
bench AS (
    SELECT benefit_code, quantile_cont(invoice_amount, 0.5) AS benchmark
    FROM filled WHERE benefit_code IS NOT NULL GROUP BY benefit_code
)
SELECT
    f.hash_membership_no, f.hash_invoice_no, f.hash_claim_no, f.hash_policy_code, f.plan_name,
    f.payee, f.claim_date, f.claim_type, f.claim_sub_type, f.payment_from, f.provider_name,
    f.service, f.diagnosis_code, f.diagnosis, f.invoice_amount, f.settled_amount, f.inv_amount,
    f.payable_amount, f.prod_currency, f.inv_currency, f.notes, f.group_name, f.icd_code,
    f.benefit_code, f.status, f.claim_audit_date, f.service_date, f.service_date_invalid,
    f.amount_adjustment, f.had_pre_audit_adjustment, f.is_suspicious, f.icd_code_missing,
    f.invoice_inflation_ratio,
    f.claim_lag_days,
    CASE WHEN f.icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') THEN 1 ELSE 0 END AS icd_is_vague,
    COALESCE(p.p_avg, f.ratio_median) AS provider_avg_inflation,
    CAST(COALESCE(p.p_count, 1) AS BIGINT) AS provider_claim_count,
    CAST(m.m_count AS BIGINT) AS member_claim_count,
    CASE WHEN f.invoice_amount IS NULL OR b.benchmark IS NULL THEN 1.0
         WHEN b.benchmark = 0 THEN CASE WHEN f.invoice_amount > 0 THEN 10.0 ELSE 1.0 END
         WHEN f.invoice_amount / b.benchmark > 10 THEN 10.0
         ELSE f.invoice_amount / b.benchmark END AS amount_vs_benchmark,
    f.is_suspicious AS proxy_fraud_label
FROM filled f
LEFT JOIN provider p ON f.provider_name = p.provider_name
LEFT JOIN member m ON f.hash_membership_no = m.hash_membership_no
LEFT JOIN bench b ON f.benefit_code = b.benefit_code
