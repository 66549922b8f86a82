-- Raw rows with names dropped and the four identifiers hashed.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export)
SELECT COALESCE(substr(sha256(membership_no), 1, 12), 'unknown') AS hash_membership_no,
       COALESCE(substr(sha256(invoice_number), 1, 12), 'unknown') AS hash_invoice_no,
       COALESCE(substr(sha256(claim_no), 1, 12), 'unknown') AS hash_claim_no,
       COALESCE(substr(sha256(policy_code), 1, 12), 'unknown') AS hash_policy_code,
       plan_name, payee, claim_date, claim_type, claim_sub_type, payment_from, provider_name, service,
       diagnosis_code, diagnosis, invoice_amount, settled_amount, inv_amount, payable_amount,
       prod_currency, inv_currency, notes, group_name, icd_code, benefit_code, doctor, status,
       claim_audit_date, service_date
FROM raw
