-- uses: borrower_profiles
SELECT sk_id_curr, employment_years FROM borrower_profiles
