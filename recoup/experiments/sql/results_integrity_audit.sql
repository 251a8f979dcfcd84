-- uses: clean_history
WITH marked AS (
    SELECT *, count(*) OVER here > 1 AS repeated,
           bool_or(arm = 'Control') OVER here AND bool_or(arm = 'Treatment') OVER here AS crossed,
           count(DISTINCT experiment_id) OVER (PARTITION BY sk_id_curr) > 1 AS shared
    FROM clean_history
    WINDOW here AS (PARTITION BY experiment_id, sk_id_curr)
)
SELECT experiment_id, count(*) AS total_rows,
       count(*) FILTER (sk_id_curr IS NULL) AS null_id_rows,
       count(*) FILTER (arm IS NULL OR arm NOT IN ('Control', 'Treatment')) AS unknown_arm_rows,
       count(*) FILTER (responded IS NULL OR amount_recovered IS NULL) AS missing_outcome_rows,
       count(*) FILTER (responded = 0 AND amount_recovered > 0) AS paid_silent_rows,
       count(DISTINCT sk_id_curr) AS borrowers,
       count(DISTINCT sk_id_curr) FILTER (repeated) AS repeated_borrowers,
       count(DISTINCT sk_id_curr) FILTER (crossed) AS crossed_borrowers,
       count(DISTINCT sk_id_curr) FILTER (shared) AS shared_borrowers
FROM marked
GROUP BY experiment_id
