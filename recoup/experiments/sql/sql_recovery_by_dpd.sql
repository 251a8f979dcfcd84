-- uses: row_measures
SELECT arm, value AS dpd_bucket, n AS borrowers, yes AS responded, rate AS response_rate_pct, money AS total_recovered,
       per_row AS avg_recovered_per_borrower
FROM row_measures WHERE label = 'bucket' ORDER BY value NULLS FIRST, arm NULLS FIRST
