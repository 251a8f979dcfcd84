-- Each enrolment with the loan's earliest response from then on.
SELECT e.*, (SELECT min(responded_at) FROM responses AS r
             WHERE r.sk_id_curr = e.sk_id_curr AND responded_at >= enrolled_at) AS first_response_at
FROM enrolments AS e
