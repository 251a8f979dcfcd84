-- uses: pooled_response_table as tables, tested_tables
SELECT round_even(x * 1e4, 0) / 1e4 AS chi2_statistic,
       round_even(p * 1e6, 0) / 1e6 AS p_value,
       1 AS degrees_of_freedom,
       p < 0.05 AS significant_at_95,
       p < 0.01 AS significant_at_99,
       round_even(a / nullif(a + b, 0) * 100 * 100, 0) / 100 AS control_response_rate_pct,
       round_even(c / nullif(c + d, 0) * 100 * 100, 0) / 100 AS treatment_response_rate_pct
FROM tested_tables
