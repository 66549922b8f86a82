-- Member-count and benchmark-ratio medians, maximum and alert counts.
SELECT CAST(quantile_cont(member_claim_count, 0.5) AS DOUBLE) AS member_count_median,
       CAST(max(member_claim_count) AS BIGINT) AS member_count_max,
       CAST(count_if(member_claim_count > 20) AS BIGINT) AS rows_member_over_20,
       quantile_cont(amount_vs_benchmark, 0.5) AS benchmark_median,
       CAST(count_if(amount_vs_benchmark > 3) AS BIGINT) AS rows_benchmark_over_3
FROM full_table
