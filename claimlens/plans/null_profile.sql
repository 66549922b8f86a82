-- Null count per raw column with any nulls, ranked.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export),
counts AS (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM counts WHERE null_count > 0
