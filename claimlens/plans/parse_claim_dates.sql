-- The three date texts beside their day-first parses.
SELECT claim_date AS claim_date_text, service_date AS service_date_text,
       claim_audit_date AS claim_audit_date_text, claim_ts AS claim_date,
       service_ts AS service_date, audit_parsed AS claim_audit_date
FROM dated_raw
