-- Rows read, removed by each filter and written, and nulls per cleaned column.
WITH kept AS (SELECT DISTINCT * FROM converted),
n AS (SELECT (SELECT count(*) FROM claim_export) AS total, count(*) AS uniq,
             count_if(prod_currency = 'KES' AND inv_currency = 'KES') AS home,
             count_if(prod_currency = 'KES' AND inv_currency = 'KES' AND benefit_code IS NOT NULL) AS complete FROM kept),
nulls AS (SELECT column_name, null_count FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE null_count))
SELECT 'rows' AS section, unnest(['read', 'removed_duplicates', 'removed_currency', 'removed_benefit', 'written']) AS item,
       CAST(unnest([total, total - uniq, uniq - home, home - complete, complete]) AS BIGINT) AS row_count FROM n
UNION ALL SELECT 'nulls', column_name, CAST(null_count AS BIGINT) FROM nulls WHERE null_count > 0
