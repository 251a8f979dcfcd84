-- uses: clean_history
SELECT grouping(arm, dpd_bucket, risk_tier, strategy_channel, strategy_offer)::INT AS rolled_up,
       arm, dpd_bucket, risk_tier, strategy_channel, strategy_offer,
       count(*) AS record_count,
       count(DISTINCT sk_id_curr) AS borrowers,
       count(*) FILTER (responded = 1) AS responders,
       sum(coalesce(amount_recovered, 0)) AS amount_recovered
FROM clean_history
GROUP BY CUBE (arm, dpd_bucket, risk_tier, strategy_channel, strategy_offer)
HAVING count(*) > 0
