-- Audit date texts and the dates with spreadsheet serials recovered.
SELECT claim_audit_date AS claim_audit_date_text, audit_ts AS claim_audit_date FROM dated_raw
