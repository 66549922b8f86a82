-- Proxy fraud label on the parsed amounts.
WITH raw AS (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export),
t AS (
SELECT regexp_replace(replace(replace(invoice_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a1,
       regexp_replace(replace(replace(settled_amount, ',', ''), 'KES', ''), '^\s+|\s+$', '', 'g') AS a2
FROM raw),
p AS (
SELECT CASE WHEN regexp_full_match(a1, '[+-]?\d+(\.\d+)?') THEN CAST(a1 AS DOUBLE) END AS invoice_amount,
       CASE WHEN regexp_full_match(a2, '[+-]?\d+(\.\d+)?') THEN CAST(a2 AS DOUBLE) END AS settled_amount
FROM t)
SELECT invoice_amount, settled_amount,
       CASE WHEN settled_amount < invoice_amount * 0.80 THEN 1 ELSE 0 END AS is_suspicious
FROM p
