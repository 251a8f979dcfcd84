-- uses: borrower_profiles
SELECT dpd_bucket, count(*) AS count FROM borrower_profiles GROUP BY ALL ORDER BY count DESC, dpd_bucket
