-- Count, mean, sample std, min, exact quartiles and max of the cleaned money columns.
WITH s AS (
    UNPIVOT (SELECT invoice_amount, settled_amount, inv_amount, payable_amount, amount_adjustment FROM cleaned)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM s GROUP BY column_name
