-- One-row overview of the claims data set.
SELECT CAST(count(*) AS BIGINT) AS claims, min(claim_date) AS first_claim, max(claim_date) AS last_claim,
       CAST(count(DISTINCT provider_name) AS BIGINT) AS providers,
       CAST(count(DISTINCT hash_membership_no) AS BIGINT) AS members,
       sum(invoice_amount) AS total_invoiced, sum(settled_amount) AS total_settled,
       avg(proxy_fraud_label) AS label_rate,
       CAST(count_if(claim_lag_days > 90) AS BIGINT) AS late_claims,
       CAST(count_if(invoice_inflation_ratio > 3) AS BIGINT) AS inflated_claims,
       CAST(count_if(icd_is_vague = 1) AS BIGINT) AS vague_claims
FROM full_table
