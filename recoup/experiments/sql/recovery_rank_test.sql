-- uses: trial_rows
WITH ranked AS (
    SELECT treated, count(*) OVER (PARTITION BY amount) AS k, rank() OVER (ORDER BY amount) + (k - 1) / 2 AS mid_rank
    FROM trial_rows
), sums AS (
    SELECT count(*) FILTER (NOT treated) AS m, count(*) FILTER (treated) AS n, count(*) AS total, max(k) AS largest_tie,
           if(m > 0, sum(mid_rank) FILTER (treated) - n * (n + 1) / 2, NULL) AS u, sum(k * k - 1) AS ties
    FROM ranked
)
SELECT m AS control_rows, n AS treatment_rows, u AS u_statistic, u / (m * n) AS win_probability,
       if(largest_tie < total, (u - m * n / 2) / sqrt(m * n / 12 * (total + 1 - ties / (total * (total - 1)))), NULL)
           AS z_score
FROM sums
