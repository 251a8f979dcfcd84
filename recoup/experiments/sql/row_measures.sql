-- The measures of the SQL reports by arm and the value of each label, null included.
-- uses: clean_history
WITH labelled AS (
    SELECT arm, responded, amount_recovered,
           unnest(['none', 'bucket', 'tier', 'offer', 'channel', 'window']) AS label,
           unnest([NULL, dpd_bucket, risk_tier, strategy_offer, strategy_channel, strategy_window]) AS value
    FROM clean_history
)
SELECT label, arm, value, count(*) AS n, sum(responded)::BIGINT AS yes,
       round_even(yes * 1e2 / n * 100, 0) / 100 AS rate,
       round_even(sum(amount_recovered), 0) AS money,
       round_even(sum(amount_recovered) / n * 100, 0) / 100 AS per_row,
       round_even(sum(amount_recovered) / nullif(yes, 0) * 100, 0) / 100 AS per_yes
FROM labelled
GROUP BY label, arm, value
