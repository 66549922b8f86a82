-- Claims of the same member in the 90 days up to each claim being scored: other scored ones and exported ones.
WITH s AS (SELECT claim_id, left(sha256(member_no), 12) AS member, date_claimed AS day FROM latest_state)
SELECT claim_id, CASE WHEN member IS NULL OR day IS NULL THEN 1 ELSE
    (SELECT count(*) FROM s o WHERE o.member = s.member AND o.day BETWEEN s.day - 89 AND s.day)
    + (SELECT count(DISTINCT hash_claim_no) FROM cleaned c WHERE c.hash_membership_no = s.member AND c.hash_claim_no <> 'unknown'
       AND CAST(c.claim_date AS DATE) BETWEEN s.day - 89 AND s.day) END AS claims_90d
FROM s
