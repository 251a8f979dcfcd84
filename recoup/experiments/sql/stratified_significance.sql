-- uses: trial_rows
WITH cells AS (
    SELECT experiment_id,
           count(*) FILTER (treated AND yes = 1)::DOUBLE AS a, count(*) FILTER (treated AND yes = 0)::DOUBLE AS b,
           count(*) FILTER (NOT treated AND yes = 1)::DOUBLE AS c,
           count(*) FILTER (NOT treated AND yes = 0)::DOUBLE AS d,
           count(*)::DOUBLE AS n, count(DISTINCT arm) = 2 AS has_both
    FROM trial_rows
    GROUP BY experiment_id, dpd_bucket
)
SELECT experiment_id, count(*) FILTER (has_both) AS strata,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) FILTER (has_both) / nullif(sum(b * c / n) FILTER (has_both), 0) AS adjusted_odds_ratio,
       (sum((a * d - b * c) / n) FILTER (has_both)) ** 2
           / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (has_both), 0)
               AS cmh_statistic,
       cmh_statistic > 3.841459 AS significant_at_95
FROM cells
GROUP BY experiment_id
