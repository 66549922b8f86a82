-- Distinct claim types and currencies of the raw export, null included.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export)
SELECT DISTINCT 'claim_type' AS column_name, claim_type AS value FROM raw
UNION
SELECT DISTINCT 'prod_currency', prod_currency FROM raw
UNION
SELECT DISTINCT 'inv_currency', inv_currency FROM raw
