-- Label mean and the contamination estimate: rounded half-even to 3 places, clamped to [0.01, 0.5].
SELECT avg(proxy_fraud_label) AS label_mean,
       least(greatest(round_even(avg(proxy_fraud_label), 3), 0.01), 0.5) AS contamination
FROM full_table
