-- Distribution of the floored, unfilled filing lag.
WITH l AS (SELECT CAST(CASE WHEN lag < 0 THEN 0 ELSE lag END AS DOUBLE) AS lag FROM (
    SELECT floor(datediff('microsecond', service_date, claim_date) / 86400000000) AS lag FROM cleaned))
SELECT CAST(count(lag) AS BIGINT) AS count, avg(lag) AS mean, stddev_samp(lag) AS std, min(lag) AS min,
       quantile_cont(lag, 0.25) AS q25, quantile_cont(lag, 0.5) AS median, quantile_cont(lag, 0.75) AS q75,
       max(lag) AS max, CAST(count_if(lag > 90) AS BIGINT) AS over_90, CAST(count_if(lag > 180) AS BIGINT) AS over_180
FROM l
