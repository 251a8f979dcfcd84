-- uses: borrower_offers
SELECT sk_id_curr, branch_id, preferred_channel, optimal_contact_window,
       row_number() OVER (PARTITION BY branch_id, preferred_channel, optimal_contact_window
                          ORDER BY expected_recovery_amt * base_response_rate DESC, sk_id_curr)::INT AS list_rank,
       offer_type, expected_recovery_amt * base_response_rate AS priority_value
FROM borrower_offers JOIN applications USING (sk_id_curr)
WHERE dpd_bucket <> 'Current' AND preferred_channel IS NOT NULL AND expected_recovery_amt > 0
QUALIFY list_rank <= 50
