WITH promises AS (
    SELECT *, (due_on + 1)::TIMESTAMP AS deadline,
           lead(accepted_at) OVER (PARTITION BY sk_id_curr ORDER BY accepted_at, acceptance_id) AS replaced_at
    FROM (SELECT DISTINCT *, TIMESTAMP '2025-07-01' AS as_of FROM accepted_offers)
    WHERE sk_id_curr IS NOT NULL AND agreed_amt > 0 AND accepted_at < as_of AND due_on >= accepted_at::DATE
), paid AS (
    SELECT *, (
        SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM repayments) AS r
        WHERE r.sk_id_curr = p.sk_id_curr AND paid_at >= accepted_at AND paid_at < least(deadline, replaced_at, as_of)
    )::DECIMAL(18, 2) AS paid_amt
    FROM promises AS p
)
SELECT acceptance_id, sk_id_curr, accepted_at, offer_type, agreed_amt::DECIMAL(18, 2) AS agreed_amt, due_on, paid_amt,
       CASE WHEN paid_amt >= agreed_amt THEN 'kept' WHEN replaced_at < deadline THEN 'replaced'
            WHEN deadline > as_of THEN 'open' ELSE 'broken' END AS status
FROM paid
