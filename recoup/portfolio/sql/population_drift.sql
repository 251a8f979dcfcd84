-- uses: borrower_profiles
WITH sides AS (
    SELECT true AS is_past, amt_credit, amt_income_total, age_years, dti, ext_score_avg FROM ab_history
    UNION ALL
    SELECT false, amt_credit, amt_income_total, age_years, dti, ext_score_avg FROM borrower_profiles
), cells AS (
    SELECT is_past, unnest(['amt_credit', 'amt_income_total', 'age_years', 'dti', 'ext_score_avg']) AS feature,
           unnest([amt_credit, amt_income_total, age_years, dti, ext_score_avg]) AS value
    FROM sides
), past_values AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE is_past AND isfinite(value) GROUP BY feature
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM past_values
), bins AS (
    SELECT feature,
           if(isfinite(value), 1 + coalesce(len([edge FOR edge IN edges IF edge < value]), 0), 0)::INT AS bin_no,
           count(*) FILTER (is_past) AS past_rows,
           count(*) FILTER (NOT is_past) AS present_rows
    FROM cells LEFT JOIN deciles USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(past_rows / nullif((SELECT count(*) FROM ab_history), 0), 1e-4) AS p,
           greatest(present_rows / nullif((SELECT count(*) FROM borrower_profiles), 0), 1e-4) AS q
    FROM bins
)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS psi_term,
       sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS feature_psi
FROM shares
