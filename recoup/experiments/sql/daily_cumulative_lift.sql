-- uses: first_responses
WITH borrowers AS (
    SELECT arm = 'Treatment' AS treated, enrolled_at::DATE AS enrolled_on, first_response_at::DATE AS responded_on
    FROM first_responses
    WHERE arm IN ('Control', 'Treatment')
), days AS (
    SELECT unnest(generate_series(min(enrolled_on), max(greatest(enrolled_on, responded_on)), INTERVAL 1 DAY))::DATE
               AS as_of
    FROM borrowers
), cells AS (
    SELECT as_of, count(*)::DOUBLE AS n,
           count(*) FILTER (NOT treated AND responded_on <= as_of) AS a, count(*) FILTER (NOT treated) - a AS b,
           count(*) FILTER (treated AND responded_on <= as_of) AS c, count(*) FILTER (treated) - c AS d
    FROM days JOIN borrowers ON enrolled_on <= as_of
    GROUP BY as_of
)
SELECT as_of, a + b AS control_enrolled, c + d AS treatment_enrolled, a AS control_responders,
       c AS treatment_responders,
       100 * (c / nullif(c + d, 0) - a / nullif(a + b, 0)) AS lift_pp,
       n * greatest(0, abs(a * d - b * c) - n / 2) ** 2 / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0)
           AS chi2_statistic
FROM cells
