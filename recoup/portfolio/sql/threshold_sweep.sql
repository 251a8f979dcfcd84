-- uses: borrower_profiles, standard_matrix
WITH pairs AS (
    SELECT high::INT AS high_max_pct, unnest(range(high + 1, 81))::INT AS low_min_pct FROM range(30, 80) AS t(high)
), tiered AS (
    SELECT pairs.*, dpd_bucket, target, amt_credit,
           CASE WHEN ext_score_avg >= low_min_pct / 1e2 THEN 'Low' WHEN ext_score_avg < high_max_pct / 1e2 THEN 'High'
                ELSE 'Medium' END AS risk_tier
    FROM pairs, borrower_profiles
)
SELECT high_max_pct, low_min_pct,
       count(*) FILTER (risk_tier = 'Low') AS low_borrowers,
       count(*) FILTER (risk_tier = 'Medium') AS medium_borrowers,
       count(*) FILTER (risk_tier = 'High') AS high_borrowers,
       count(*) FILTER (risk_tier = 'High' AND target = 1) AS high_defaults,
       coalesce(sum(round_even(amt_credit * recovery_rate_if_responded * (1 - discount_pct / 1e2) * 100, 0) / 100), 0)
           AS expected_recovery_total
FROM tiered JOIN standard_matrix USING (dpd_bucket, risk_tier) RIGHT JOIN pairs USING (high_max_pct, low_min_pct)
GROUP BY ALL
