-- Pre-audit adjustment and its flag on the parsed amounts.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export),
t AS (
SELECT regexp_replace(replace(replace(invoice_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a1,
       regexp_replace(replace(replace(inv_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a3
FROM raw),
p AS (
SELECT CASE WHEN regexp_full_match(a1, '[+-]?\d+(\.\d+)?') THEN CAST(a1 AS DOUBLE) END AS invoice_amount,
       CASE WHEN regexp_full_match(a3, '[+-]?\d+(\.\d+)?') THEN CAST(a3 AS DOUBLE) END AS inv_amount
FROM t)
SELECT invoice_amount, inv_amount, invoice_amount - inv_amount AS amount_adjustment,
       CASE WHEN COALESCE(invoice_amount = inv_amount, FALSE) THEN 0 ELSE 1 END AS had_pre_audit_adjustment
FROM p
