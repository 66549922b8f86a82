-- Raw rows whose two currencies are both KES.
SELECT * FROM (
SELECT CASE WHEN COLUMNS(*) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN NULL ELSE COLUMNS(*) END FROM claim_export)
WHERE prod_currency = 'KES' AND inv_currency = 'KES'
