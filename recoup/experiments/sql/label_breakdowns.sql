-- The standard measures by arm and the value of each of four labels.
-- uses: clean_history
SELECT label, arm, value,
       count(sk_id_curr) AS borrowers,
       coalesce(sum(h.responded), 0)::BIGINT AS responded,
       coalesce(sum(h.amount_recovered), 0) AS amount_recovered,
       round_even(coalesce(sum(h.responded), 0) / nullif(borrowers, 0) * 100 * 100, 0) / 100 AS response_rate_pct,
       round_even(coalesce(sum(h.amount_recovered), 0) / nullif(borrowers, 0) * 100, 0) / 100 AS recovery_per_contact
FROM (UNPIVOT clean_history ON dpd_bucket, strategy_offer, strategy_channel, strategy_window
      INTO NAME label VALUE value) AS h
WHERE arm IS NOT NULL
GROUP BY label, arm, value
