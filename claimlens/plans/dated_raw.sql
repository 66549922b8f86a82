-- Raw export with null tokens turned into nulls and the three day-first dates parsed;
-- audit_ts also recovers spreadsheet day serials.
WITH raw AS (
    SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
                                    'None', '<NA>', '#N/A')
                THEN NULL ELSE COLUMNS(*) END
    FROM claim_export
),
parsed AS (
    SELECT *,
        COALESCE(
            CASE WHEN regexp_full_match(claim_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(claim_date, '%d/%m/%Y') END,
            CASE WHEN regexp_full_match(claim_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(claim_date, '%d/%m/%Y %H:%M') END,
            CASE WHEN regexp_full_match(claim_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(claim_date, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(claim_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(claim_date, '%d-%m-%Y') END) AS claim_ts,
        COALESCE(
            CASE WHEN regexp_full_match(service_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(service_date, '%d/%m/%Y') END,
            CASE WHEN regexp_full_match(service_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(service_date, '%d/%m/%Y %H:%M') END,
            CASE WHEN regexp_full_match(service_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(service_date, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(service_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(service_date, '%d-%m-%Y') END) AS service_ts,
        COALESCE(
            CASE WHEN regexp_full_match(claim_audit_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(claim_audit_date, '%d/%m/%Y') END,
            CASE WHEN regexp_full_match(claim_audit_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(claim_audit_date, '%d/%m/%Y %H:%M') END,
            CASE WHEN regexp_full_match(claim_audit_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(claim_audit_date, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(claim_audit_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(claim_audit_date, '%d-%m-%Y') END) AS audit_parsed
    FROM raw
)
SELECT *,
    COALESCE(audit_parsed,
        CASE WHEN regexp_full_match(claim_audit_date, '\d+(\.\d+)?')
                  AND TRY_CAST(claim_audit_date AS DECIMAL(38, 12)) BETWEEN 1 AND 2958465
             THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(
                  TRY_CAST(claim_audit_date AS DECIMAL(38, 12)) * 86400000000) AS BIGINT)) END) AS audit_ts
FROM parsed
