-- uses: borrower_profiles
SELECT sk_id_curr, dti FROM borrower_profiles
