-- Exact distinct providers, members and ICD codes.
SELECT CAST(count(DISTINCT provider_name) AS BIGINT) AS providers,
       CAST(count(DISTINCT hash_membership_no) AS BIGINT) AS members,
       CAST(count(DISTINCT icd_code) AS BIGINT) AS icd_codes
FROM cleaned
