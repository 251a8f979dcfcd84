-- The profile rules on the relation `loans`, with gaps filled from the relation `population`. Other columns are kept.
WITH filled AS (
    SELECT * REPLACE (coalesce(cnt_fam_members, (SELECT median(cnt_fam_members) FROM population)) AS cnt_fam_members),
           coalesce(ext_source_1, (SELECT median(ext_source_1) FROM population)) AS s1,
           coalesce(ext_source_2, (SELECT median(ext_source_2) FROM population)) AS s2,
           coalesce(ext_source_3, (SELECT median(ext_source_3) FROM population)) AS s3
    FROM loans
), measured AS (
    SELECT *,
           round_even(-days_birth::BIGINT / 365e0 * 10, 0) / 10 AS age_years,
           if(days_employed > 0, 0e0, round_even(-days_employed::BIGINT / 365e0 * 10, 0) / 10) AS employment_years,
           (coalesce(s1, 0) + coalesce(s2, 0) + coalesce(s3, 0)) / nullif(list_count([s1, s2, s3]), 0) AS ext_score_avg,
           amt_annuity / amt_income_total AS ratio,
           if(isnan(ratio), NULL, round_even(ratio * 1e4, 0) / 1e4) AS dti
    FROM filled
), clamped AS (
    SELECT *,
           CASE WHEN dti < 0 THEN 0 WHEN dti > 1 THEN 1 ELSE dti END AS burden,
           CASE WHEN amt_income_total < 0 THEN 0 WHEN amt_income_total > 2e5 THEN 1
                ELSE amt_income_total / 2e5 END AS wealth,
           CASE WHEN employment_years > 20 THEN 1 ELSE employment_years / 20 END AS stability
    FROM measured
), scored AS (
    SELECT *,
           round_even((4e-1 * (age_years / 70) + 3e-1 * (1 - ext_score_avg) + 3e-1 * burden) * 1e4, 0) / 1e4 AS c,
           round_even((5e-1 * (1 - age_years / 70) + 3e-1 * ext_score_avg + 2e-1 * (1 - burden)) * 1e4, 0) / 1e4 AS s,
           round_even((4e-1 * wealth + 4e-1 * ext_score_avg + 2e-1 * stability) * 1e4, 0) / 1e4 AS e,
           nullif(coalesce(c, 0) + coalesce(s, 0) + coalesce(e, 0), 0) AS total,
           round_even(c / total * 1e4, 0) / 1e4 AS call_affinity_score,
           round_even(s / total * 1e4, 0) / 1e4 AS sms_affinity_score,
           round_even(e / total * 1e4, 0) / 1e4 AS email_affinity_score
    FROM clamped
)
SELECT *,
       CASE WHEN target = 0 AND ext_score_avg >= 6e-1 THEN 'Current'
            WHEN target = 1 AND ext_score_avg < 5e-1 AND dti <= 35e-2 THEN 'DPD_31_60'
            WHEN target = 1 AND ext_score_avg < 5e-1 AND dti > 35e-2 THEN 'DPD_61_90'
            ELSE 'DPD_1_30' END AS dpd_bucket,
       CASE WHEN ext_score_avg >= 65e-2 THEN 'Low'
            WHEN ext_score_avg < 45e-2 THEN 'High' ELSE 'Medium' END AS risk_tier,
       CASE greatest(call_affinity_score, sms_affinity_score, email_affinity_score)
            WHEN call_affinity_score THEN 'CALL' WHEN sms_affinity_score THEN 'SMS'
            WHEN email_affinity_score THEN 'EMAIL'
       END AS preferred_channel,
       CASE WHEN employment_years > 3 AND region_rating_client <= 2 THEN 'Evening (6-8 PM)'
            WHEN employment_years <= 3 OR region_rating_client = 3 THEN 'Morning (9-11 AM)'
            ELSE 'Afternoon (2-4 PM)' END AS optimal_contact_window
FROM scored
