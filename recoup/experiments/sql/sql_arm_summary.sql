-- uses: row_measures
SELECT arm, n AS total_borrowers, yes AS total_responded, rate AS response_rate_pct, money AS total_recovered,
       per_row AS avg_recovery_per_borrower, per_yes AS recovery_per_response
FROM row_measures WHERE label = 'none' ORDER BY arm NULLS FIRST
