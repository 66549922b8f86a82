-- Missing-code flag and defaults for missing descriptive fields.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export)
SELECT CAST(icd_code IS NULL AS INTEGER) AS icd_code_missing,
       COALESCE(plan_name, 'UNKNOWN') AS plan_name, COALESCE(icd_code, 'UNKNOWN') AS icd_code,
       COALESCE(diagnosis, 'UNKNOWN') AS diagnosis, COALESCE(payee, 'UNKNOWN') AS payee,
       COALESCE(group_name, 'INDIVIDUAL') AS group_name, COALESCE(notes, '') AS notes,
       COALESCE(diagnosis_code, 'OTHERS') AS diagnosis_code
FROM raw
