-- uses: borrower_profiles, standard_rates
WITH under_policy AS (
    SELECT unnest((SELECT list(DISTINCT policy_name) FROM offer_rules)) AS policy_name, dpd_bucket, risk_tier,
           amt_credit
    FROM borrower_profiles
), offered AS (
    SELECT policy_name, amt_credit, urgency_flag, r.offer_type IS NULL AS fell_back,
           coalesce(r.offer_type, 'Payment Reminder') AS offer_type, if(fell_back, 0, discount_pct) AS discount
    FROM under_policy LEFT JOIN offer_rules AS r USING (policy_name, dpd_bucket, risk_tier)
), valued AS (
    SELECT *, round_even(amt_credit * recovery_rate_if_responded * (1 - discount / 1e2) * 100, 0) / 100 AS amount
    FROM offered LEFT JOIN standard_rates USING (offer_type)
)
SELECT policy_name, offer_type, count(*) AS borrowers,
       count(*) FILTER (fell_back) AS fallback_borrowers,
       count(*) FILTER (urgency_flag) AS urgent_borrowers,
       count(*) FILTER (amount IS NULL) AS unvalued_borrowers,
       sum(amount) AS expected_recovery_total
FROM valued
GROUP BY ALL
