-- The standard offer of each bucket and tier, with its rates.
-- uses: standard_rates
SELECT * FROM (
    VALUES ('Current', 'Low', 'Payment Reminder', 0, false),
           ('Current', 'Medium', 'Payment Reminder', 0, false),
           ('Current', 'High', 'Early Intervention', 0, true),
           ('DPD_1_30', 'Low', 'Payment Reminder', 0, false),
           ('DPD_1_30', 'Medium', 'Settlement Offer', 5, false),
           ('DPD_1_30', 'High', 'Settlement Offer', 8, true),
           ('DPD_31_60', 'Low', 'Settlement Offer', 5, false),
           ('DPD_31_60', 'Medium', 'Settlement Offer', 10, true),
           ('DPD_31_60', 'High', 'Restructuring Proposal', 0, true),
           ('DPD_61_90', 'Low', 'Settlement Offer', 12, true),
           ('DPD_61_90', 'Medium', 'Restructuring Proposal', 0, true),
           ('DPD_61_90', 'High', 'Legal Warning + Offer', 15, true)
) AS cells (dpd_bucket, risk_tier, offer_type, discount_pct, urgency_flag)
JOIN standard_rates USING (offer_type)
