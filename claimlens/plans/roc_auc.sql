-- ROC AUC of the filled inflation ratio against the proxy label, ties counting half.
WITH s AS (SELECT invoice_inflation_ratio AS score, proxy_fraud_label AS y FROM full_table
           WHERE invoice_inflation_ratio IS NOT NULL AND proxy_fraud_label IS NOT NULL),
g AS (SELECT score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM s GROUP BY score),
c AS (SELECT pos, neg, COALESCE(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM c
