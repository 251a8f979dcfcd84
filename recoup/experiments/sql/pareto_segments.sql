-- uses: trial_rows
WITH segments AS (
    SELECT dpd_bucket, risk_tier, count(sk_id_curr) AS borrowers, sum(amount) AS amount_recovered,
           round_even(sum(amount) / nullif(sum(sum(amount)) OVER (), 0) * 100 * 100, 0) / 100 AS recovery_share_pct
    FROM trial_rows
    WHERE treated AND dpd_bucket IS NOT NULL AND risk_tier IS NOT NULL
    GROUP BY dpd_bucket, risk_tier
)
SELECT *, round_even(sum(recovery_share_pct) OVER ranking * 100, 0) / 100 AS cumulative_pct
FROM segments
WINDOW ranking AS (ORDER BY amount_recovered DESC, dpd_bucket, risk_tier)
ORDER BY amount_recovered DESC, dpd_bucket, risk_tier
