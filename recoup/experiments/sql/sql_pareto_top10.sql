-- uses: clean_history
WITH segments AS (
    SELECT dpd_bucket, risk_tier, count(*) AS n, round_even(sum(amount_recovered), 0) AS money
    FROM clean_history WHERE arm = 'Treatment' GROUP BY ALL
), placed AS (
    SELECT *, money * 100 / nullif((SELECT sum(money) FROM segments), 0) AS share,
           row_number() OVER (ORDER BY money DESC NULLS LAST, dpd_bucket NULLS FIRST, risk_tier NULLS FIRST) AS place
    FROM segments
)
SELECT dpd_bucket, risk_tier, n AS borrowers, money AS total_recovered, round_even(share * 100, 0) / 100 AS share_pct,
       round_even(sum(share) OVER (ORDER BY place) * 100, 0) / 100 AS cumulative_pct
FROM placed WHERE place <= 10 ORDER BY place
