-- Claims flagged per rule and share of all claims, plus any rule.
WITH n AS (SELECT count(*) AS total FROM rule_hits),
r AS (
    SELECT 0 AS rule_order, 'any rule' AS rule_name, count_if(is_flagged) AS fired FROM rule_hits
    UNION ALL SELECT 1, 'Claim lag exceeds 90 days', count_if(list_contains(fired_rule_names, 'Claim lag exceeds 90 days')) FROM rule_hits
    UNION ALL SELECT 2, 'Invoice inflation above 3x', count_if(list_contains(fired_rule_names, 'Invoice inflation above 3x')) FROM rule_hits
    UNION ALL SELECT 3, 'Vague ICD code used', count_if(list_contains(fired_rule_names, 'Vague ICD code used')) FROM rule_hits
    UNION ALL SELECT 4, 'Claim filed after audit date', count_if(list_contains(fired_rule_names, 'Claim filed after audit date')) FROM rule_hits
    UNION ALL SELECT 5, 'High-value claim with vague diagnosis', count_if(list_contains(fired_rule_names, 'High-value claim with vague diagnosis')) FROM rule_hits)
SELECT CAST(rule_order AS INTEGER) AS rule_order, rule_name, CAST(fired AS BIGINT) AS claims_fired,
       CASE WHEN n.total > 0 THEN fired / n.total END AS share
FROM r CROSS JOIN n
