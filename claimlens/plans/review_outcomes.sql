-- Decisions per original risk level, with within-level shares.
SELECT original_risk_level, reviewer_decision, CAST(count(*) AS BIGINT) AS overrides,
       count(*) / sum(count(*)) OVER (PARTITION BY original_risk_level) AS share
FROM overrides GROUP BY original_risk_level, reviewer_decision
