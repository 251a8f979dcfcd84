-- uses: row_measures
SELECT value AS strategy_channel, n AS borrowers, yes AS responded, rate AS response_rate_pct, money AS total_recovered,
       per_row AS recovery_per_contact
FROM row_measures WHERE label = 'channel' AND arm = 'Treatment' ORDER BY rate DESC, value NULLS FIRST
