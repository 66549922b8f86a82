-- Distinct raw date texts that could not be parsed (audit dates after serial recovery).
SELECT 'claim_date' AS column_name, claim_date AS raw_text, CAST(count(*) AS BIGINT) AS row_count
FROM dated_raw WHERE claim_date IS NOT NULL AND claim_ts IS NULL GROUP BY claim_date
UNION ALL
SELECT 'service_date', service_date, CAST(count(*) AS BIGINT)
FROM dated_raw WHERE service_date IS NOT NULL AND service_ts IS NULL GROUP BY service_date
UNION ALL
SELECT 'claim_audit_date', claim_audit_date, CAST(count(*) AS BIGINT)
FROM dated_raw WHERE claim_audit_date IS NOT NULL AND audit_ts IS NULL GROUP BY claim_audit_date
