-- uses: experiment_response_tables as tables, tested_tables
WITH scaled AS (
    SELECT p, p * count(*) OVER () / row_number() OVER (ORDER BY p) AS q FROM tested_tables WHERE p IS NOT NULL
)
SELECT experiment_id, title, (a + b)::BIGINT AS control_rows, (c + d)::BIGINT AS treatment_rows,
       100 * (c / nullif(c + d, 0) - a / nullif(a + b, 0)) AS lift_pp,
       x AS chi2_statistic,
       round_even(p * 1e6, 0) / 1e6 AS p_value,
       (SELECT round_even(min(least(q, 1)) * 1e6, 0) / 1e6 FROM scaled WHERE scaled.p >= t.p) AS q_value
FROM tested_tables AS t LEFT JOIN experiments USING (experiment_id)
