-- uses: borrower_profiles, unique_attempts, unique_payments
WITH loans AS (
    SELECT dpd_bucket, arm,
           (SELECT coalesce(sum(amount), 0)::DOUBLE FROM unique_payments AS p
            WHERE p.sk_id_curr = e.sk_id_curr AND paid_at >= enrolled_at AND paid_at < ends_at) AS cash,
           (SELECT coalesce(sum(cost_amt), 0)::DOUBLE FROM unique_attempts AS a
            WHERE a.sk_id_curr = e.sk_id_curr AND attempted_at >= enrolled_at AND attempted_at < ends_at) AS spent
    FROM (SELECT *, enrolled_at + INTERVAL 28 DAY AS ends_at FROM enrolments) AS e
    JOIN borrower_profiles USING (sk_id_curr)
), arms AS (
    SELECT dpd_bucket, arm, count(*) AS n, avg(cash) AS cash, avg(spent) AS spent, var_samp(cash - spent) AS variance
    FROM loans
    GROUP BY dpd_bucket, arm
)
SELECT a.dpd_bucket, a.arm, a.n AS borrowers, coalesce(h.n, 0) AS holdout_borrowers,
       a.cash AS cash_per_borrower, a.spent AS cost_per_borrower,
       (a.cash - a.spent) - (h.cash - h.spent) AS gain_per_borrower,
       gain_per_borrower - 1.96 * sqrt(a.variance / a.n + h.variance / h.n) AS ci_low,
       gain_per_borrower + 1.96 * sqrt(a.variance / a.n + h.variance / h.n) AS ci_high
FROM arms AS a LEFT JOIN arms AS h ON h.dpd_bucket = a.dpd_bucket AND h.arm = 'Holdout'
WHERE a.arm IN ('Control', 'Treatment')
