-- Converted claim rows before de-duplication: names dropped, ids hashed, dates and amounts parsed.
SELECT
    COALESCE(substr(sha256(membership_no), 1, 12), 'unknown') AS hash_membership_no,
    COALESCE(substr(sha256(invoice_number), 1, 12), 'unknown') AS hash_invoice_no,
    COALESCE(substr(sha256(claim_no), 1, 12), 'unknown') AS hash_claim_no,
    COALESCE(substr(sha256(policy_code), 1, 12), 'unknown') AS hash_policy_code,
    plan_name, payee, claim_ts AS claim_date, claim_type, claim_sub_type, payment_from,
    provider_name, service, diagnosis_code, diagnosis,
    CASE WHEN regexp_full_match(regexp_replace(replace(replace(invoice_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
         THEN CAST(regexp_replace(replace(replace(invoice_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS invoice_amount,
    CASE WHEN regexp_full_match(regexp_replace(replace(replace(settled_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
         THEN CAST(regexp_replace(replace(replace(settled_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS settled_amount,
    CASE WHEN regexp_full_match(regexp_replace(replace(replace(inv_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
         THEN CAST(regexp_replace(replace(replace(inv_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS inv_amount,
    CASE WHEN regexp_full_match(regexp_replace(replace(replace(payable_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
         THEN CAST(regexp_replace(replace(replace(payable_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS payable_amount,
    prod_currency, inv_currency, notes, group_name, icd_code, benefit_code, status,
    audit_ts AS claim_audit_date,
    COALESCE(service_ts, claim_ts) AS service_date,
    CAST(service_ts IS NULL AS INTEGER) AS service_date_invalid,
    doctor
FROM dated_raw
