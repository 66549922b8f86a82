-- Raw rows with a benefit code, without the doctor column.
SELECT * EXCLUDE (doctor) FROM (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export)
WHERE benefit_code IS NOT NULL
