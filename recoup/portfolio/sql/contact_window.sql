-- uses: borrower_profiles
SELECT sk_id_curr, optimal_contact_window FROM borrower_profiles
