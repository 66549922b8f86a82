-- Periods of consecutive saves of a claim that break the same rules.
WITH e AS (
    SELECT DISTINCT ON (claim_id, event_id) claim_id, event_id, updated_at, date_from, date_claimed, claim_audit_date, icd_code,
           CASE WHEN isnan(claimed_amount) THEN 0 ELSE COALESCE(claimed_amount, 0) END AS claimed,
           CASE WHEN isnan(approved_amount) THEN 0 ELSE COALESCE(approved_amount, 0) END AS approved
    FROM claim_events),
n AS (
    SELECT claim_id, event_id, updated_at, list_filter([
        CASE WHEN date_claimed - date_from > 90 THEN 'Claim lag exceeds 90 days' END,
        CASE WHEN claimed / NULLIF(CASE WHEN approved <> 0 THEN approved ELSE claimed END, 0) > 3 THEN 'Invoice inflation above 3x' END,
        CASE WHEN icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') THEN 'Vague ICD code used' END,
        CASE WHEN date_claimed > claim_audit_date THEN 'Claim filed after audit date' END,
        CASE WHEN claimed > 20000 AND icd_code IN ('Z51.9', 'Z00.0', 'Z76.9') THEN 'High-value claim with vague diagnosis' END],
        lambda x: x IS NOT NULL) AS names
    FROM e),
b AS (SELECT *, CASE WHEN names = lag(names) OVER w THEN 0 ELSE 1 END AS begins FROM n
      WINDOW w AS (PARTITION BY claim_id ORDER BY updated_at, event_id)),
p AS (SELECT *, sum(begins) OVER (PARTITION BY claim_id ORDER BY updated_at, event_id) AS period FROM b),
g AS (SELECT claim_id, period, names, count(*) AS saves, min(updated_at) AS valid_from FROM p GROUP BY ALL)
SELECT claim_id, CAST(period AS INTEGER) AS period, names AS fired_rule_names,
       list_filter(COALESCE(lag(names) OVER v, []), lambda x: NOT list_contains(names, x)) AS cleared_rule_names,
       saves, valid_from, lead(valid_from) OVER v AS valid_to
FROM g WINDOW v AS (PARTITION BY claim_id ORDER BY period)
