-- uses: label_breakdowns
SELECT * EXCLUDE (label, arm) RENAME (value AS strategy_channel)
FROM label_breakdowns WHERE label = 'strategy_channel' AND arm = 'Treatment' ORDER BY value
