-- uses: borrower_profiles
SELECT sk_id_curr, risk_tier FROM borrower_profiles
