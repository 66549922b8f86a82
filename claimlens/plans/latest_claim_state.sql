-- Current state per claim: the save with the greatest (updated_at, event_id), with save count and first save.
WITH ev AS (
    SELECT DISTINCT event_id, claim_id, op, updated_at, received_at,
           CASE WHEN isnan(claimed_amount) THEN NULL ELSE claimed_amount END AS claimed_amount,
           CASE WHEN isnan(approved_amount) THEN NULL ELSE approved_amount END AS approved_amount,
           date_from, date_to, date_claimed, claim_audit_date, icd_code, icd_code_1, provider_name,
           member_no, benefit_code
    FROM claim_events),
agg AS (SELECT claim_id, CAST(count(DISTINCT event_id) AS BIGINT) AS saves, min(updated_at) AS first_saved
        FROM ev GROUP BY claim_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, event_id DESC) AS rn FROM ev)
SELECT r.event_id, r.claim_id, r.op, r.updated_at, r.received_at, r.claimed_amount, r.approved_amount,
       r.date_from, r.date_to, r.date_claimed, r.claim_audit_date, r.icd_code, r.icd_code_1,
       r.provider_name, r.member_no, r.benefit_code, a.saves, a.first_saved
FROM ranked r JOIN agg a USING (claim_id) WHERE r.rn = 1
