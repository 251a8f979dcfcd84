-- uses: label_breakdowns
SELECT * EXCLUDE (label) RENAME (value AS dpd_bucket, recovery_per_contact AS avg_recovered)
FROM label_breakdowns WHERE label = 'dpd_bucket' ORDER BY arm, value
