-- Most frequent benefit codes (10) and ICD codes (20).
WITH c AS (
    SELECT 'benefit_code' AS list, benefit_code AS code, CAST(count(*) AS BIGINT) AS rows FROM cleaned
    WHERE benefit_code IS NOT NULL GROUP BY benefit_code
    UNION ALL
    SELECT 'icd_code', icd_code, CAST(count(*) AS BIGINT) FROM cleaned WHERE icd_code IS NOT NULL GROUP BY icd_code),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY list ORDER BY rows DESC, code) AS INTEGER) AS rank FROM c)
SELECT list, rank, code, rows,
       CASE WHEN list = 'icd_code' THEN code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') END AS is_vague
FROM r WHERE (list = 'benefit_code' AND rank <= 10) OR (list = 'icd_code' AND rank <= 20)
