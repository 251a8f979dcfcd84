-- uses: unique_attempts, unique_payments, clean_applications
SELECT sk_id_curr, arm, count(*) AS attempts, coalesce(sum(cost_amt), 0)::DECIMAL(18, 2) AS contact_cost,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
FROM unique_attempts AS a JOIN enrolments USING (sk_id_curr) JOIN clean_applications USING (sk_id_curr)
WHERE amt_credit > 0
  AND amt_credit::DECIMAL(38, 2) <= (
      SELECT sum(amount) FROM unique_payments AS p
      WHERE p.sk_id_curr = a.sk_id_curr AND paid_at >= enrolled_at AND paid_at < attempted_at)
GROUP BY sk_id_curr, arm
