-- Frequencies of status, currency and diagnosis-category values in the raw export.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export),
s AS (UNPIVOT (SELECT status, prod_currency, inv_currency, diagnosis_code FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM s WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, row_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS INTEGER) AS rank
FROM c
