-- uses: borrower_offers
SELECT sk_id_curr, base_response_rate, recovery_rate_if_responded FROM borrower_offers
