-- uses: borrower_offers as earlier
-- uses: refreshed_portfolio as loans, refreshed_portfolio as population, profile_columns as profiles
-- uses: offered_profiles as later
SELECT sk_id_curr,
       CASE WHEN earlier.sk_id_curr IS NULL THEN 'added' WHEN later.sk_id_curr IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       earlier.offer_type AS old_offer, later.offer_type AS new_offer,
       earlier.discount_pct AS old_discount, later.discount_pct AS new_discount,
       earlier.preferred_channel AS old_channel, later.preferred_channel AS new_channel,
       earlier.optimal_contact_window AS old_window, later.optimal_contact_window AS new_window
FROM earlier FULL JOIN later USING (sk_id_curr)
WHERE old_offer IS DISTINCT FROM new_offer OR old_discount IS DISTINCT FROM new_discount
   OR old_channel IS DISTINCT FROM new_channel OR old_window IS DISTINCT FROM new_window
