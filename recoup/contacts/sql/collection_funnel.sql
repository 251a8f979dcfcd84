WITH attempted AS (
    SELECT *, (SELECT min(attempted_at) FROM contact_attempts AS log
               WHERE log.sk_id_curr = e.sk_id_curr AND attempted_at >= enrolled_at) AS step_1
    FROM enrolments AS e
), reached AS (
    SELECT *, (SELECT min(attempted_at) FROM contact_attempts AS log
               WHERE log.sk_id_curr = e.sk_id_curr AND attempted_at >= step_1 AND outcome = 'reached') AS step_2
    FROM attempted AS e
), responded AS (
    SELECT *, (SELECT min(responded_at) FROM responses AS log
               WHERE log.sk_id_curr = e.sk_id_curr AND responded_at >= step_2) AS step_3
    FROM reached AS e
), paid AS (
    SELECT *, (SELECT min(paid_at) FROM repayments AS log
               WHERE log.sk_id_curr = e.sk_id_curr AND paid_at >= step_3 AND amount > 0) AS step_4
    FROM responded AS e
)
SELECT arm, date_trunc('week', enrolled_at)::DATE AS cohort_week, count(*) AS enrolled, count(step_1) AS attempted,
       count(step_2) AS reached, count(step_3) AS responded, count(step_4) AS paid
FROM paid
GROUP BY arm, cohort_week
