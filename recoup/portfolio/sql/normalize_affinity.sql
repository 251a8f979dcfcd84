-- uses: borrower_profiles
SELECT sk_id_curr, call_affinity_score, sms_affinity_score, email_affinity_score FROM borrower_profiles
