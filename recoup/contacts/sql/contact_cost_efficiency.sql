-- uses: unique_attempts, unique_payments
WITH effort AS (
    SELECT arm, count(*) AS made, sum(cost_amt) AS spent
    FROM unique_attempts JOIN enrolments USING (sk_id_curr) WHERE attempted_at >= enrolled_at GROUP BY arm
), cash AS (
    SELECT arm, sum(amount) AS received
    FROM unique_payments JOIN enrolments USING (sk_id_curr) WHERE paid_at >= enrolled_at GROUP BY arm
)
SELECT arm, borrowers, coalesce(made, 0) AS attempts,
       coalesce(spent, 0)::DECIMAL(18, 2) AS contact_cost,
       coalesce(received, 0)::DECIMAL(18, 2) AS net_collected,
       net_collected::DOUBLE / made AS collected_per_attempt,
       (net_collected - contact_cost)::DOUBLE / borrowers AS margin_per_borrower
FROM (SELECT arm, count(*) AS borrowers FROM enrolments GROUP BY arm)
LEFT JOIN effort USING (arm) LEFT JOIN cash USING (arm)
