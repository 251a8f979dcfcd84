-- uses: unique_attempts
WITH loads AS (
    SELECT sk_id_curr, attempted_at,
           count(*) OVER (PARTITION BY sk_id_curr ORDER BY epoch_us(attempted_at) RANGE 604799999999 PRECEDING)
               AS recent
    FROM unique_attempts
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(*) AS attempts, count(*) FILTER (recent > 7) AS breaches, max(recent) AS peak_load,
       min(attempted_at) FILTER (recent > 7) AS first_breach_at, max(attempted_at) FILTER (recent > 7) AS last_breach_at
FROM loads
GROUP BY sk_id_curr
HAVING breaches > 0
