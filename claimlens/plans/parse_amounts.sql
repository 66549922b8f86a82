-- The four money texts and their parsed values.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export),
t AS (
SELECT invoice_amount AS invoice_amount_text, settled_amount AS settled_amount_text,
       inv_amount AS inv_amount_text, payable_amount AS payable_amount_text,
       regexp_replace(replace(replace(invoice_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a1,
       regexp_replace(replace(replace(settled_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a2,
       regexp_replace(replace(replace(inv_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a3,
       regexp_replace(replace(replace(payable_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a4
FROM raw)
SELECT invoice_amount_text, settled_amount_text, inv_amount_text, payable_amount_text,
       CASE WHEN regexp_full_match(a1, '[+-]?\d+(\.\d+)?') THEN CAST(a1 AS DOUBLE) END AS invoice_amount,
       CASE WHEN regexp_full_match(a2, '[+-]?\d+(\.\d+)?') THEN CAST(a2 AS DOUBLE) END AS settled_amount,
       CASE WHEN regexp_full_match(a3, '[+-]?\d+(\.\d+)?') THEN CAST(a3 AS DOUBLE) END AS inv_amount,
       CASE WHEN regexp_full_match(a4, '[+-]?\d+(\.\d+)?') THEN CAST(a4 AS DOUBLE) END AS payable_amount
FROM t
