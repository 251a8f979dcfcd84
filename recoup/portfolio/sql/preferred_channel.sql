-- uses: borrower_profiles
SELECT sk_id_curr, preferred_channel FROM borrower_profiles
