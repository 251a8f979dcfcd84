-- uses: label_breakdowns
SELECT * EXCLUDE (label, arm) RENAME (value AS strategy_window)
FROM label_breakdowns WHERE label = 'strategy_window' AND arm = 'Treatment' ORDER BY value
