-- Each offer's chance of a response, and the share of the credit recovered on one.
SELECT * FROM (
    VALUES ('Payment Reminder', 0.45::DOUBLE, 1.00::DOUBLE),
           ('Early Intervention', 0.55, 0.90),
           ('Settlement Offer', 0.38, 0.85),
           ('Restructuring Proposal', 0.30, 0.60),
           ('Legal Warning + Offer', 0.22, 0.50)
) AS rates (offer_type, base_response_rate, recovery_rate_if_responded)
