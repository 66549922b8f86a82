-- Claims without a flag, or whose latest save is newer than the flag.
SELECT s.claim_id, s.updated_at AS last_save, f.updated_at AS flag_updated_at,
       CASE WHEN f.claim_id IS NULL THEN 'no flag' ELSE 'newer save' END AS reason
FROM latest_state s LEFT JOIN fraud_flags f ON s.claim_id = f.claim_id
WHERE f.claim_id IS NULL OR s.updated_at > f.updated_at
