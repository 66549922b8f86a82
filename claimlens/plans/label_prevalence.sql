-- Positives, negatives and rate of the proxy label and of vague codes.
SELECT 'is_suspicious' AS flag, CAST(count_if(is_suspicious = 1) AS BIGINT) AS positives,
       CAST(count_if(is_suspicious = 0) AS BIGINT) AS negatives,
       count_if(is_suspicious = 1) / NULLIF(count_if(is_suspicious IN (0, 1)), 0) AS rate FROM full_table
UNION ALL
SELECT 'icd_is_vague', CAST(count_if(icd_is_vague = 1) AS BIGINT), CAST(count_if(icd_is_vague = 0) AS BIGINT),
       count_if(icd_is_vague = 1) / NULLIF(count_if(icd_is_vague IN (0, 1)), 0) FROM full_table
