-- uses: borrower_profiles
SELECT sk_id_curr, age_years FROM borrower_profiles
