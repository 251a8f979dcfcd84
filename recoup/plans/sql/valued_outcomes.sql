-- The results of the relation `offers`, given each borrower's arm and response in the relation `outcomes`.
SELECT offers.*, arm,
       if(arm = 'Control', 'CALL', preferred_channel) AS strategy_channel,
       if(arm = 'Control', 'Morning (9-11 AM)', optimal_contact_window) AS strategy_window,
       if(arm = 'Control', 'Payment Reminder', offer_type) AS strategy_offer,
       if(arm = 'Control', 0.38, least(
           0.38 * CASE preferred_channel WHEN 'CALL' THEN 1.15 WHEN 'SMS' THEN 1.12 ELSE 1.10 END * 1.2
               + if(urgency_flag, 0.05, 0),
           0.95))::DOUBLE AS strategy_response_rate,
       responded,
       CASE WHEN responded = 0 THEN 0 WHEN arm = 'Control' THEN amt_credit * 9e-1 ELSE expected_recovery_amt END
           AS amount_recovered
FROM offers JOIN outcomes USING (sk_id_curr)
