-- Distribution of adjustments on adjusted rows, with up and down counts.
WITH a AS (SELECT amount_adjustment AS v FROM cleaned WHERE had_pre_audit_adjustment = 1 AND amount_adjustment IS NOT NULL)
SELECT CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max, CAST(count_if(v > 0) AS BIGINT) AS up, CAST(count_if(v < 0) AS BIGINT) AS down
FROM a
