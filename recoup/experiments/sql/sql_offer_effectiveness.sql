-- uses: row_measures
SELECT arm, value AS strategy_offer, n AS borrowers, rate AS response_rate_pct, per_row AS avg_recovery_per_borrower
FROM row_measures WHERE label = 'offer' ORDER BY arm NULLS FIRST, per_row DESC, value NULLS FIRST
