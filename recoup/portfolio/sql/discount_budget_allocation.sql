-- uses: borrower_offers
WITH discounts AS (
    SELECT sk_id_curr, ext_score_avg,
           round_even(amt_credit * recovery_rate_if_responded * discount_pct, 0)::BIGINT AS discount_cents
    FROM borrower_offers
    WHERE discount_pct > 0 AND amt_credit > 0
)
SELECT sk_id_curr, row_number() OVER queue AS queue_position, discount_cents,
       (sum(discount_cents) OVER queue)::BIGINT AS running_cents,
       5 * sum(discount_cents) OVER queue <= 2 * sum(discount_cents) OVER () AS funded
FROM discounts
WINDOW queue AS (ORDER BY ext_score_avg NULLS LAST, sk_id_curr)
