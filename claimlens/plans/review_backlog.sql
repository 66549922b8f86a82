-- Claims entering, leaving and waiting in the review queue per day, each day counted on its own.
WITH d AS (SELECT claim_id, CAST(min(created_at) AS DATE) AS decided FROM overrides
           WHERE reviewer_decision IN ('APPROVE', 'REJECT') GROUP BY claim_id),
s AS (SELECT CAST(f.created_at AS DATE) AS entry,
             CASE WHEN decided IS NOT NULL THEN greatest(decided, CAST(f.created_at AS DATE)) END AS leaving
      FROM fraud_flags f LEFT JOIN d USING (claim_id) WHERE overall_risk_level <> 'LOW'),
days AS (SELECT CAST(unnest(generate_series(min(entry), greatest(max(entry), max(leaving)), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, count(*) FILTER (entry = day) AS entered, count(*) FILTER (leaving = day) AS left_queue,
       count(*) FILTER (entry <= day AND (leaving IS NULL OR leaving > day)) AS waiting,
       min(entry) FILTER (entry <= day AND (leaving IS NULL OR leaving > day)) AS oldest_entry
FROM days, s GROUP BY day
