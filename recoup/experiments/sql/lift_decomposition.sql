-- uses: trial_rows
SELECT dpd_bucket,
       avg(yes) FILTER (NOT treated) AS control_rate,
       avg(yes) FILTER (treated) AS treatment_rate,
       sum(amount) FILTER (NOT treated) / sum(yes) FILTER (NOT treated) AS control_efficiency,
       sum(amount) FILTER (treated) / sum(yes) FILTER (treated) AS treatment_efficiency,
       (treatment_rate - control_rate) * control_efficiency AS response_effect,
       treatment_rate * (treatment_efficiency - control_efficiency) AS efficiency_effect,
       avg(amount) FILTER (treated) - avg(amount) FILTER (NOT treated) AS lift_per_borrower
FROM trial_rows
WHERE dpd_bucket IS NOT NULL
GROUP BY dpd_bucket
HAVING control_rate > 0 AND treatment_rate > 0
