-- uses: first_responses
WITH durations AS (
    SELECT arm, first_response_at IS NOT NULL AS responded,
           coalesce(first_response_at, greatest(max(enrolled_at) OVER (), (SELECT max(responded_at) FROM responses)))
               AS ended_at, enrolled_at
    FROM first_responses
), days AS (
    SELECT arm, ((epoch_us(ended_at) - epoch_us(enrolled_at)) // 86400000000)::INT AS day_no,
           (sum(count(*)) OVER (PARTITION BY arm ORDER BY day_no DESC))::BIGINT AS at_risk,
           count(*) FILTER (responded) AS responders, count(*) FILTER (NOT responded) AS censored
    FROM durations
    GROUP BY arm, day_no
)
SELECT *, 1 - product(1 - responders / at_risk) OVER (PARTITION BY arm ORDER BY day_no) AS response_probability
FROM days
