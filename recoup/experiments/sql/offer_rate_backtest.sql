-- uses: observed_results, first_responses, unique_payments
WITH treated AS (
    SELECT r.*, (SELECT sum(amount) FROM unique_payments AS p
                 WHERE p.sk_id_curr = r.sk_id_curr
                   AND paid_at >= first_response_at AND paid_at < first_response_at + INTERVAL 30 DAY) AS cash
    FROM observed_results AS r JOIN first_responses USING (sk_id_curr)
    WHERE r.arm = 'Treatment' AND expected_recovery_amt > 0
)
SELECT offer_type, discount_pct, count(*) AS borrowers, sum(responded)::BIGINT AS responders,
       any_value(base_response_rate) AS assumed_response_rate,
       avg(responded) AS observed_response_rate,
       sum(responded * expected_recovery_amt) AS expected_total,
       coalesce(sum(cash), 0)::DECIMAL(18, 2) AS collected_total,
       collected_total::DOUBLE / nullif(expected_total, 0) AS realisation
FROM treated
GROUP BY offer_type, discount_pct
