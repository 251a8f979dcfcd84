-- uses: observed_results, unique_attempts, unique_payments
WITH planned AS (
    SELECT r.*, enrolled_at,
           greatest((SELECT max(attempted_at) FROM contact_attempts), (SELECT max(enrolled_at) FROM enrolments)) AS now
    FROM observed_results AS r JOIN enrolments USING (sk_id_curr)
), known AS (
    SELECT *,
           (SELECT sum(amount) FROM unique_payments AS p
            WHERE p.sk_id_curr = b.sk_id_curr AND paid_at BETWEEN enrolled_at AND now) AS paid,
           (SELECT count(*) FROM unique_attempts AS a
            WHERE a.sk_id_curr = b.sk_id_curr AND attempted_at > now - INTERVAL 7 DAY) AS recent_attempts,
           (SELECT max(attempted_at) FROM unique_attempts AS a
            WHERE a.sk_id_curr = b.sk_id_curr AND outcome = 'reached') AS reached_at,
           (SELECT max(responded_at) FROM responses AS r
            WHERE r.sk_id_curr = b.sk_id_curr AND responded_at <= now) AS answered_at
    FROM planned AS b
)
SELECT sk_id_curr, arm, strategy_channel, strategy_window, strategy_offer,
       coalesce(paid, 0)::DECIMAL(18, 2) AS net_paid, recent_attempts,
       CASE WHEN amt_credit > 0 AND paid >= amt_credit::DECIMAL(38, 2) THEN 'settled'
            WHEN answered_at > now - INTERVAL 7 DAY THEN 'in touch'
            WHEN recent_attempts >= 7 THEN 'at the cap'
            WHEN reached_at > now - INTERVAL 72 HOUR THEN 'awaiting reply'
            ELSE 'due' END AS status
FROM known
