-- Cleaned, pseudonymised claims (32 columns): distinct converted rows, home currency only,
-- derived audit columns, defaults filled, rows without a benefit code removed.
SELECT
    hash_membership_no, hash_invoice_no, hash_claim_no, hash_policy_code,
    COALESCE(plan_name, 'UNKNOWN') AS plan_name,
    COALESCE(payee, 'UNKNOWN') AS payee,
    claim_date, claim_type, claim_sub_type, payment_from, provider_name, service,
    COALESCE(diagnosis_code, 'OTHERS') AS diagnosis_code,
    COALESCE(diagnosis, 'UNKNOWN') AS diagnosis,
    invoice_amount, settled_amount, inv_amount, payable_amount, prod_currency, inv_currency,
    COALESCE(notes, '') AS notes,
    COALESCE(group_name, 'INDIVIDUAL') AS group_name,
    COALESCE(icd_code, 'UNKNOWN') AS icd_code,
    benefit_code, status, claim_audit_date, service_date, service_date_invalid,
    invoice_amount - inv_amount AS amount_adjustment,
    CASE WHEN COALESCE(invoice_amount = inv_amount, FALSE) THEN 0 ELSE 1 END AS had_pre_audit_adjustment,
    CASE WHEN settled_amount < invoice_amount * 0.80 THEN 1 ELSE 0 END AS is_suspicious,
    CAST(icd_code IS NULL AS INTEGER) AS icd_code_missing
FROM (SELECT DISTINCT * FROM converted)
WHERE prod_currency = 'KES' AND inv_currency = 'KES' AND benefit_code IS NOT NULL
