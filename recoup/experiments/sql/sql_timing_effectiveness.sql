-- uses: row_measures
SELECT value AS strategy_window, n AS borrowers, rate AS response_rate_pct, per_row AS recovery_per_contact
FROM row_measures WHERE label = 'window' AND arm = 'Treatment' ORDER BY rate DESC, value NULLS FIRST
