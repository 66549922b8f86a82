-- ICD codes whose diagnosis text says unspecified or not elsewhere classified.
SELECT icd_code,
       CAST(count_if(COALESCE(contains(lower(diagnosis), 'unspecified') OR contains(lower(diagnosis), 'not elsewhere classified'), FALSE)) AS BIGINT) AS matching_rows,
       CAST(count(*) AS BIGINT) AS total_rows,
       COALESCE(icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9'), FALSE) AS in_list
FROM cleaned GROUP BY icd_code
HAVING matching_rows > 0
