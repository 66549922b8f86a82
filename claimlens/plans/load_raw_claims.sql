-- The raw export with the null tokens turned into nulls.
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END
FROM (SELECT policy_code, plan_name, membership_no, patient_name, principal_member, payee, claim_date,
             claim_type, claim_sub_type, payment_from, provider_name, service, diagnosis_code, diagnosis,
             invoice_number, claim_no, invoice_amount, settled_amount, inv_amount, payable_amount,
             prod_currency, inv_currency, notes, group_name, icd_code, benefit_code, doctor, status,
             claim_audit_date, service_date FROM claim_export)
