-- Share of compared lines settled for less than invoiced.
WITH c AS (SELECT count_if(invoice_amount IS NOT NULL AND settled_amount IS NOT NULL) AS compared,
                  count_if(invoice_amount IS NOT NULL AND settled_amount IS NOT NULL AND settled_amount < invoice_amount) AS under
           FROM cleaned)
SELECT CAST(compared AS BIGINT) AS compared_rows, CAST(under AS BIGINT) AS underpaid_rows,
       CASE WHEN compared > 0 THEN under / compared END AS share FROM c
