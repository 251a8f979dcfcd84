-- uses: observed_results
WITH cells AS (
    SELECT preferred_channel, urgency_flag,
           count(*) FILTER (arm = 'Control') AS m, count(*) FILTER (arm = 'Treatment') AS n,
           count(*) FILTER (arm = 'Control' AND responded = 1) AS a,
           count(*) FILTER (arm = 'Treatment' AND responded = 1) AS c,
           any_value(strategy_response_rate) FILTER (arm = 'Treatment')
               / any_value(strategy_response_rate) FILTER (arm = 'Control') AS planned_factor,
           1.96 * sqrt(1 / nullif(a, 0) - 1 / m + (1 / nullif(c, 0) - 1 / n)) AS log_margin
    FROM observed_results
    GROUP BY preferred_channel, urgency_flag
)
SELECT preferred_channel, urgency_flag, m AS control_rows, n AS treatment_rows,
       a AS control_responders, c AS treatment_responders, planned_factor,
       c * m / nullif(a * n, 0) AS observed_factor,
       observed_factor * exp(-log_margin) AS ci_low, observed_factor * exp(log_margin) AS ci_high,
       planned_factor BETWEEN ci_low AND ci_high AS plan_holds
FROM cells
