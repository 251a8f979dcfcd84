-- uses: borrower_offers
SELECT sk_id_curr, expected_recovery_amt FROM borrower_offers
