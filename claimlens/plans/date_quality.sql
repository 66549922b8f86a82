-- Parse failures and parsed range per date column.
SELECT 'claim_date' AS column_name, CAST(count_if(claim_ts IS NULL) AS BIGINT) AS null_count,
       min(claim_ts) AS min_value, max(claim_ts) AS max_value FROM dated_raw
UNION ALL
SELECT 'service_date', CAST(count_if(service_ts IS NULL) AS BIGINT), min(service_ts), max(service_ts) FROM dated_raw
UNION ALL
SELECT 'claim_audit_date', CAST(count_if(audit_parsed IS NULL) AS BIGINT), min(audit_parsed), max(audit_parsed) FROM dated_raw
