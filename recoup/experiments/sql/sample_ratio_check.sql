-- uses: trial_rows
WITH sizes AS (
    SELECT experiment_id, false AS is_total, dpd_bucket, count(*) AS total_rows,
           count(*) FILTER (treated) AS treatment_rows
    FROM trial_rows GROUP BY experiment_id, dpd_bucket
    UNION ALL
    SELECT experiment_id, true, NULL, count(*), count(*) FILTER (treated) FROM trial_rows GROUP BY experiment_id
)
SELECT sizes.*, if(isnan(treatment_share), NULL, treatment_share) AS planned_share,
       CASE WHEN planned_share > 0 AND planned_share < 1
            THEN (treatment_rows - total_rows * planned_share) / sqrt(total_rows * planned_share * (1 - planned_share))
       END AS z_score,
       abs(z_score) > 3.29 AS mismatch
FROM sizes LEFT JOIN experiments USING (experiment_id)
