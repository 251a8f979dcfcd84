-- Yates' chi-square statistic and its upper tail for the cells a, b, c and d of the relation `tables`.
WITH statistics AS (
    SELECT *, a + b + c + d AS n,
           n * greatest(0, abs(a * d - b * c) - n / 2) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS x
    FROM tables
)
SELECT *,
       CASE WHEN x = 0 THEN 1 WHEN x > 60 THEN 0
            ELSE 1 - list_sum([exp((k + 0.5) * ln(x / 2) - x / 2 - lgamma(k + 1.5)) FOR k IN range(200)]) END AS p
FROM statistics
