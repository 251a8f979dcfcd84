-- uses: clean_applications as loans, clean_applications as population, profiled_loans
SELECT sk_id_curr, c AS call_affinity_score, s AS sms_affinity_score, e AS email_affinity_score FROM profiled_loans
