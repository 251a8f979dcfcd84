-- uses: row_measures
SELECT arm, value AS risk_tier, n AS borrowers, rate AS response_rate_pct, money AS total_recovered
FROM row_measures WHERE label = 'tier' ORDER BY value NULLS FIRST, arm NULLS FIRST
