-- The relation `profiles` with its standard offers.
-- uses: standard_matrix
SELECT *,
       round_even(amt_credit * recovery_rate_if_responded * (1 - discount_pct / 1e2) * 100, 0) / 100
           AS expected_recovery_amt
FROM profiles JOIN standard_matrix USING (dpd_bucket, risk_tier)
