-- The five audit rules over each claim's current state, fired names in rule order.
WITH f AS (
    SELECT claim_id, COALESCE(claimed_amount, 0) AS claimed, COALESCE(approved_amount, 0) AS approved,
           date_from, date_claimed, claim_audit_date, icd_code
    FROM latest_state),
p AS (
    SELECT claim_id,
        COALESCE(date_claimed - date_from, 0) > 90 AS r1,
        COALESCE(CASE WHEN (CASE WHEN approved <> 0 THEN approved ELSE claimed END) = 0 THEN 1.0
                      ELSE claimed / (CASE WHEN approved <> 0 THEN approved ELSE claimed END) END > 3, FALSE) AS r2,
        COALESCE(icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9'), FALSE) AS r3,
        COALESCE(date_claimed > claim_audit_date, FALSE) AS r4,
        claimed > 20000 AND COALESCE(icd_code IN ('Z51.9', 'Z00.0', 'Z76.9'), FALSE) AS r5
    FROM f)
SELECT claim_id, r1 OR r2 OR r3 OR r4 OR r5 AS is_flagged,
       list_filter([CASE WHEN r1 THEN 'Claim lag exceeds 90 days' END,
                    CASE WHEN r2 THEN 'Invoice inflation above 3x' END,
                    CASE WHEN r3 THEN 'Vague ICD code used' END,
                    CASE WHEN r4 THEN 'Claim filed after audit date' END,
                    CASE WHEN r5 THEN 'High-value claim with vague diagnosis' END], lambda x: x IS NOT NULL) AS fired_rule_names
FROM p
