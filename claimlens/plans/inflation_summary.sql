-- Distribution of the uncapped inflation ratio.
WITH r AS (SELECT CASE WHEN settled_amount = 0 THEN NULL ELSE invoice_amount / settled_amount END AS ratio FROM cleaned)
SELECT CAST(count(ratio) AS BIGINT) AS count, avg(ratio) AS mean, stddev_samp(ratio) AS std, min(ratio) AS min,
       quantile_cont(ratio, 0.25) AS q25, quantile_cont(ratio, 0.5) AS median, quantile_cont(ratio, 0.75) AS q75,
       max(ratio) AS max, CAST(count_if(ratio > 3) AS BIGINT) AS over_3
FROM r
