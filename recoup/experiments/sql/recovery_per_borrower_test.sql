-- uses: trial_rows
SELECT experiment_id, count(*) FILTER (NOT treated) AS control_rows, count(*) FILTER (treated) AS treatment_rows,
       avg(amount) FILTER (NOT treated) AS control_mean, avg(amount) FILTER (treated) AS treatment_mean,
       treatment_mean - control_mean AS mean_difference,
       sqrt(var_samp(amount) FILTER (NOT treated) / control_rows + var_samp(amount) FILTER (treated) / treatment_rows)
           AS std_error,
       mean_difference / nullif(std_error, 0) AS welch_t,
       mean_difference - 1.96 * std_error AS ci_low,
       mean_difference + 1.96 * std_error AS ci_high,
       mean_difference * treatment_rows AS incremental_recovery
FROM trial_rows
GROUP BY experiment_id
