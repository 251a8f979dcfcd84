-- uses: unique_payments
WITH borrowers AS (
    SELECT arm = 'Treatment' AS treated,
           coalesce(sum(amount) FILTER (paid_at >= enrolled_at - INTERVAL 56 DAY AND paid_at < enrolled_at), 0)::DOUBLE
               AS x,
           coalesce(sum(amount) FILTER (paid_at >= enrolled_at AND paid_at < enrolled_at + INTERVAL 28 DAY), 0)::DOUBLE
               AS y
    FROM enrolments LEFT JOIN unique_payments USING (sk_id_curr)
    WHERE arm IN ('Control', 'Treatment')
    GROUP BY sk_id_curr, arm
), slope AS (
    SELECT coalesce(covar_samp(x, y) / nullif(var_samp(x), 0), 0) AS theta FROM borrowers
), adjusted AS (
    SELECT *, y - (SELECT theta FROM slope) * x AS z FROM borrowers
)
SELECT count(*) FILTER (NOT treated) AS control_borrowers, count(*) FILTER (treated) AS treatment_borrowers,
       (SELECT theta FROM slope) AS theta,
       avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS raw_lift,
       sqrt(var_samp(y) FILTER (treated) / treatment_borrowers + var_samp(y) FILTER (NOT treated) / control_borrowers)
           AS raw_std_error,
       avg(z) FILTER (treated) - avg(z) FILTER (NOT treated) AS adjusted_lift,
       sqrt(var_samp(z) FILTER (treated) / treatment_borrowers + var_samp(z) FILTER (NOT treated) / control_borrowers)
           AS adjusted_std_error
FROM adjusted
