-- uses: borrower_profiles
SELECT sk_id_curr, dpd_bucket FROM borrower_profiles
