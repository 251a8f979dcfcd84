-- uses: borrower_profiles
SELECT sk_id_curr, ext_score_avg FROM borrower_profiles
