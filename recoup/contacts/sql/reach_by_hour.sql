-- uses: unique_attempts
WITH per_loan AS (
    SELECT channel, hour(attempted_at)::INT AS hour, contact_window, count(*) AS attempts,
           avg((outcome = 'reached')::INT) AS rate
    FROM unique_attempts
    WHERE sk_id_curr IS NOT NULL AND outcome IS NOT NULL AND channel IN ('CALL', 'SMS', 'EMAIL')
    GROUP BY sk_id_curr, channel, hour, contact_window
)
SELECT channel, hour, contact_window, count(*) AS borrowers, sum(attempts)::BIGINT AS attempts, avg(rate) AS reach_rate,
       avg(rate) / nullif((SELECT avg(rate) FROM per_loan AS other WHERE other.channel = own.channel), 0)
           AS timing_factor
FROM per_loan AS own
GROUP BY channel, hour, contact_window
