-- Invoiced and settled totals, their gap and the gap's share.
WITH s AS (SELECT sum(CAST(invoice_amount AS DECIMAL(38, 2))) AS inv,
                  sum(CAST(settled_amount AS DECIMAL(38, 2))) AS sett FROM cleaned)
SELECT CAST(inv AS DOUBLE) AS total_invoiced, CAST(sett AS DOUBLE) AS total_settled,
       CAST(inv - sett AS DOUBLE) AS gap,
       CASE WHEN inv <> 0 THEN CAST(inv - sett AS DOUBLE) / CAST(inv AS DOUBLE) END AS gap_share
FROM s
