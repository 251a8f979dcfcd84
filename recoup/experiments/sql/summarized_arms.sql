-- The arm summary of the relation `results`.
SELECT arm,
       count(sk_id_curr) AS total_borrowers,
       coalesce(sum(responded), 0)::BIGINT AS total_responded,
       coalesce(sum(amount_recovered), 0) AS total_recovered_inr,
       avg(amt_credit) AS avg_credit_amt,
       avg(strategy_response_rate) AS avg_response_rate,
       round_even(total_responded / nullif(total_borrowers, 0) * 100 * 100, 0) / 100 AS actual_response_rate_pct,
       round_even(total_recovered_inr / nullif(total_borrowers, 0) * 100, 0) / 100 AS avg_recovery_per_borrower,
       round_even(total_recovered_inr / if(total_responded = 0, 1, total_responded) * 100, 0) / 100
           AS contact_efficiency
FROM results
WHERE arm IS NOT NULL
GROUP BY arm
