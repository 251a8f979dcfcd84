-- uses: recovery_by_dpd, offer_effectiveness, channel_performance, timing_analysis
SELECT 'recovery_by_dpd' AS report, * RENAME (dpd_bucket AS segment, avg_recovered AS recovery_per_head)
FROM recovery_by_dpd
UNION ALL SELECT 'offer_effectiveness', * FROM offer_effectiveness
UNION ALL SELECT 'channel_performance', 'Treatment', * FROM channel_performance
UNION ALL SELECT 'timing_analysis', 'Treatment', * FROM timing_analysis
