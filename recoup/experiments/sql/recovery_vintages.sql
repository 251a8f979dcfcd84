-- uses: clean_applications, unique_payments
WITH members AS (
    SELECT sk_id_curr, arm, enrolled_at, date_trunc('week', enrolled_at)::DATE AS cohort_week, amt_credit
    FROM enrolments JOIN clean_applications USING (sk_id_curr)
    WHERE amt_credit > 0
), paid AS (
    SELECT arm, cohort_week, (epoch_us(paid_at) - epoch_us(enrolled_at)) // 604800000000 AS week_no, sum(amount) AS cash
    FROM members JOIN unique_payments USING (sk_id_curr)
    WHERE amount IS NOT NULL AND paid_at >= enrolled_at
    GROUP BY ALL
), cohorts AS (
    SELECT arm, cohort_week, sum(amt_credit) AS exposure FROM members GROUP BY ALL
), weeks AS (
    SELECT arm, cohort_week, unnest(range(coalesce(max(week_no), 0) + 1))::INT AS week_no, exposure
    FROM cohorts LEFT JOIN paid USING (arm, cohort_week)
    GROUP BY arm, cohort_week, exposure
)
SELECT weeks.*, coalesce(cash, 0)::DECIMAL(18, 2) AS net_collected,
       (sum(coalesce(cash, 0)) OVER (PARTITION BY arm, cohort_week ORDER BY week_no))::DECIMAL(18, 2)
           AS cumulative_collected,
       cumulative_collected::DOUBLE / exposure AS recovered_share
FROM weeks LEFT JOIN paid USING (arm, cohort_week, week_no)
