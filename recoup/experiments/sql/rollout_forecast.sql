-- uses: borrower_profiles, trial_rows
WITH portfolio AS (
    SELECT dpd_bucket, risk_tier, count(*) AS borrowers,
           coalesce(sum(amt_credit) FILTER (amt_credit > 0), 0) AS exposure
    FROM borrower_profiles
    GROUP BY ALL
), evidence AS (
    SELECT dpd_bucket, risk_tier, least(count(*) FILTER (treated), count(*) FILTER (NOT treated)) AS smaller_arm,
           sum(amount) FILTER (NOT treated) / sum(amt_credit) FILTER (NOT treated) AS control_yield,
           sum(amount) FILTER (treated) / sum(amt_credit) FILTER (treated) AS treatment_yield
    FROM trial_rows
    WHERE amt_credit > 0 AND amount_recovered IS NOT NULL
    GROUP BY ALL
)
SELECT portfolio.*, control_yield, treatment_yield, exposure * (treatment_yield - control_yield) AS forecast_gain,
       CASE WHEN coalesce(smaller_arm, 0) < 30 THEN 'next test' WHEN forecast_gain > 0 THEN 'rollout'
            ELSE 'holdout' END AS decision
FROM portfolio LEFT JOIN evidence USING (dpd_bucket, risk_tier)
