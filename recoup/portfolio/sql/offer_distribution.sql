-- uses: borrower_offers
SELECT dpd_bucket, offer_type, count(*) AS count FROM borrower_offers GROUP BY ALL ORDER BY dpd_bucket, offer_type
