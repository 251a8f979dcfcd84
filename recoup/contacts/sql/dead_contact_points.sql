-- uses: unique_attempts
WITH dated AS (
    SELECT *, max(attempted_at) FILTER (outcome = 'reached') OVER (PARTITION BY sk_id_curr, contact_point_id)
                  AS last_reached_at
    FROM unique_attempts
    WHERE sk_id_curr IS NOT NULL AND contact_point_id IS NOT NULL
)
SELECT sk_id_curr, contact_point_id, last_reached_at,
       count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'wrong_person') AS wrong_person,
       coalesce(sum(cost_amt), 0)::DECIMAL(18, 2) AS wasted_cost
FROM dated
WHERE outcome IN ('failed', 'wrong_person') AND coalesce(attempted_at > last_reached_at, true)
GROUP BY ALL
HAVING failed >= 3 OR wrong_person > 0
