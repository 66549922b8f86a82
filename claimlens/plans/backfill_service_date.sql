-- Invalid-service-date flag and the service date filled from the claim date.
SELECT service_date AS service_date_text, claim_ts AS claim_date,
       COALESCE(service_ts, claim_ts) AS service_date,
       CAST(service_ts IS NULL AS INTEGER) AS service_date_invalid
FROM dated_raw
