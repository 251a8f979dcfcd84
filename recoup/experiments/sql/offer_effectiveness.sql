-- uses: label_breakdowns
SELECT * EXCLUDE (label) RENAME (value AS strategy_offer)
FROM label_breakdowns WHERE label = 'strategy_offer' ORDER BY arm, value
