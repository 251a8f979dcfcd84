-- uses: first_responses
WITH outcomes AS (
    SELECT arm = 'Treatment' AS treated, enrolled_at + INTERVAL 14 DAY AS ends_at,
           coalesce(first_response_at <= ends_at, false)::INT AS responded
    FROM first_responses
    WHERE arm IN ('Control', 'Treatment') AND ends_at <= (SELECT max(responded_at) FROM responses)
), looks AS (
    SELECT as_of, count(*) FILTER (NOT treated) AS m, count(*) FILTER (treated) AS n,
           avg(responded) FILTER (NOT treated) AS c, avg(responded) FILTER (treated) AS t,
           nullif(c * (1 - c) / m + t * (1 - t) / n, 0) AS v, 25e-4 AS prior
    FROM (SELECT DISTINCT ends_at::DATE AS as_of FROM outcomes) JOIN outcomes ON ends_at::DATE <= as_of
    GROUP BY as_of
), tested AS (
    SELECT *, sqrt(v * (v + prior) / prior * ln((v + prior) / v * 400)) AS margin,
           min(least(sqrt((v + prior) / v) * exp(-prior * (t - c) ** 2 / (2 * v * (v + prior))), 1))
               OVER (ORDER BY as_of) AS p
    FROM looks
)
SELECT as_of, m AS control_rows, n AS treatment_rows, 100 * (t - c) AS lift_pp,
       lift_pp - 100 * margin AS ci_low_pp, lift_pp + 100 * margin AS ci_high_pp, p AS p_value, p < 0.05 AS can_stop
FROM tested
