-- uses: unique_attempts
WITH channels AS (
    SELECT sk_id_curr, channel AS best_channel,
           (count(*) FILTER (outcome = 'reached') + 1) / (count(*) + 2) AS channel_score
    FROM unique_attempts
    WHERE channel IN ('CALL', 'SMS', 'EMAIL')
    GROUP BY sk_id_curr, channel
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr
                               ORDER BY channel_score DESC, list_position(['CALL', 'SMS', 'EMAIL'], channel)) = 1
), windows AS (
    SELECT sk_id_curr, contact_window AS best_window,
           (count(*) FILTER (outcome = 'reached') + 1) / (count(*) + 2) AS window_score
    FROM unique_attempts
    WHERE contact_window IS NOT NULL
    GROUP BY sk_id_curr, contact_window
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY window_score DESC, min(hour(attempted_at))) = 1
), totals AS (
    SELECT sk_id_curr, count(*) AS attempts, count(*) FILTER (outcome = 'reached') AS reached
    FROM unique_attempts
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
SELECT * FROM totals LEFT JOIN channels USING (sk_id_curr) LEFT JOIN windows USING (sk_id_curr)
