-- uses: unique_attempts, first_responses
WITH runs AS (
    SELECT arm, sk_id_curr, cost_amt,
           row_number() OVER (PARTITION BY sk_id_curr ORDER BY attempted_at, attempt_id) AS place,
           first_response_at IS NOT NULL AND place = count(*) OVER (PARTITION BY sk_id_curr) AS success
    FROM unique_attempts JOIN first_responses USING (sk_id_curr)
    WHERE attempted_at BETWEEN enrolled_at AND coalesce(first_response_at, 'infinity')
)
SELECT arm, least(place, 10)::INT AS attempt_no, count(*) AS attempts, count(DISTINCT sk_id_curr) AS borrowers,
       count(*) FILTER (success) AS successes, successes / attempts AS success_rate,
       coalesce(sum(cost_amt), 0)::DECIMAL(18, 2) AS contact_cost
FROM runs
GROUP BY arm, attempt_no
