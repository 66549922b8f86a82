-- Agreement of invoice_amount and inv_amount.
WITH c AS (SELECT count_if(NOT COALESCE(invoice_amount = inv_amount, FALSE)) AS mismatches, count(*) AS total_rows FROM cleaned)
SELECT 'invoice_amount' AS a, 'inv_amount' AS b, CAST(mismatches AS BIGINT) AS mismatches,
       CAST(total_rows AS BIGINT) AS total_rows,
       CASE WHEN total_rows > 0 THEN mismatches / total_rows END AS mismatch_share,
       mismatches = 0 AS always_agree
FROM c
