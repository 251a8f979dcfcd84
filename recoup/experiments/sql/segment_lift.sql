-- uses: trial_rows
WITH rates AS (
    SELECT dpd_bucket, risk_tier, count(*) FILTER (NOT treated) AS m, count(*) FILTER (treated) AS n,
           avg(yes) FILTER (NOT treated) AS c, avg(yes) FILTER (treated) AS t
    FROM trial_rows
    WHERE dpd_bucket IS NOT NULL AND risk_tier IS NOT NULL
    GROUP BY ALL
)
SELECT dpd_bucket, risk_tier, m AS control_rows, n AS treatment_rows, c AS control_rate, t AS treatment_rate,
       t - c AS lift,
       lift - 1.96 * sqrt(c * (1 - c) / m + t * (1 - t) / n) AS ci_low,
       lift + 1.96 * sqrt(c * (1 - c) / m + t * (1 - t) / n) AS ci_high,
       (1.96 + 0.8416) ** 2 * (c * (1 - c) + t * (1 - t)) / nullif(lift, 0) ** 2 AS needed_per_arm
FROM rates
