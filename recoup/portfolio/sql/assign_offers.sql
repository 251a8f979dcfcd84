-- uses: borrower_offers
SELECT sk_id_curr, offer_type, discount_pct, urgency_flag FROM borrower_offers
