-- uses: borrower_profiles, unique_attempts
WITH plans AS (
    SELECT sk_id_curr, enrolled_at, arm, if(arm = 'Control', 'CALL', preferred_channel) AS strategy_channel,
           if(arm = 'Control', 'Morning (9-11 AM)', optimal_contact_window) AS strategy_window
    FROM borrower_profiles JOIN enrolments USING (sk_id_curr)
    WHERE arm IN ('Control', 'Treatment')
), judged AS (
    SELECT plans.*, attempt_id, coalesce(channel = strategy_channel, false) AS right_channel,
           coalesce(contact_window = strategy_window, false) AS right_window
    FROM plans LEFT JOIN unique_attempts AS a ON a.sk_id_curr = plans.sk_id_curr AND attempted_at >= enrolled_at
)
SELECT arm, strategy_channel, strategy_window, count(DISTINCT sk_id_curr) AS borrowers, count(attempt_id) AS attempts,
       count(*) FILTER (right_channel) AS on_channel,
       count(*) FILTER (right_window) AS in_window,
       count(*) FILTER (right_channel AND right_window) AS on_plan,
       count(DISTINCT sk_id_curr) FILTER (attempt_id IS NOT NULL AND NOT (right_channel AND right_window))
           AS off_plan_borrowers
FROM judged
GROUP BY ALL
