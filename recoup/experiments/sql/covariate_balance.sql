-- uses: trial_rows
WITH cells AS (
    SELECT experiment_id, treated,
           unnest(['amt_credit', 'amt_income_total', 'age_years', 'employment_years', 'dti', 'ext_score_avg',
                   'cnt_fam_members', 'region_rating_client']) AS covariate,
           unnest([amt_credit, amt_income_total, age_years, employment_years, dti, ext_score_avg,
                   cnt_fam_members, region_rating_client]) AS value
    FROM trial_rows
), sides AS (
    SELECT *, if(isfinite(value) AND NOT treated, value, NULL) AS c, if(isfinite(value) AND treated, value, NULL) AS t
    FROM cells
)
SELECT experiment_id, covariate, count(c) AS control_n, count(t) AS treatment_n,
       avg(c) AS control_mean, avg(t) AS treatment_mean,
       (avg(t) - avg(c)) / nullif(sqrt((var_samp(c) + var_samp(t)) / 2), 0) AS std_difference,
       abs(std_difference) > 0.1 AS imbalanced
FROM sides
GROUP BY experiment_id, covariate
