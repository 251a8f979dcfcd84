-- The stored columns of the profiles of the relation `loans`.
-- uses: profiled_loans
SELECT sk_id_curr, target, amt_credit, amt_annuity, amt_income_total, age_years, employment_years, code_gender,
       name_contract_type, ext_score_avg, dti, cnt_fam_members, region_rating_client, dpd_bucket, risk_tier,
       call_affinity_score, sms_affinity_score, email_affinity_score, preferred_channel, optimal_contact_window
FROM profiled_loans
