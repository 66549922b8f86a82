-- Per provider and active claim day: rows that day and in the 30 days ending on it.
WITH d AS (SELECT provider_name, CAST(claim_date AS DATE) AS claim_day, count(*) AS day_rows
           FROM cleaned WHERE provider_name IS NOT NULL AND claim_date IS NOT NULL GROUP BY ALL)
SELECT provider_name, claim_day, CAST(day_rows AS BIGINT) AS day_rows,
       CAST(sum(day_rows) OVER (PARTITION BY provider_name ORDER BY claim_day
            RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_30d
FROM d
