-- One row per raw column: name, position, type, non-null count and totals.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
cols AS (SELECT column_name, column_index AS ordinal FROM duckdb_columns()
         WHERE table_name = 'claim_export')
SELECT c.column_name, CAST(o.ordinal AS INTEGER) AS ordinal, 'string' AS data_type,
       CAST(c.non_null AS BIGINT) AS non_null,
       (SELECT CAST(count(*) AS BIGINT) FROM raw) AS total_rows, 30 AS total_columns
FROM counts c JOIN cols o USING (column_name)
