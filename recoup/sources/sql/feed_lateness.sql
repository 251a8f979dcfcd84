WITH delivered(feed, id, happened_at, arrived_at) AS (
    SELECT 'application_updates', update_id, changed_at, received_at FROM application_updates
    UNION ALL SELECT 'contact_attempts', attempt_id, attempted_at, logged_at FROM contact_attempts
    UNION ALL SELECT 'responses', response_id, responded_at, logged_at FROM responses
    UNION ALL SELECT 'repayments', payment_id, paid_at, booked_at FROM repayments
)
SELECT feed, date_trunc('week', happened_at)::DATE AS week_start,
       count(DISTINCT id) AS events, count(*) - count(DISTINCT id) AS repeats,
       count(DISTINCT id) FILTER (arrived_at > happened_at + INTERVAL 1 HOUR) AS late_by_hour,
       count(DISTINCT id) FILTER (arrived_at > happened_at + INTERVAL 1 DAY) AS late_by_day,
       count(DISTINCT id) FILTER (arrived_at > happened_at + INTERVAL 7 DAY) AS late_by_week,
       greatest(max(epoch_us(arrived_at) - epoch_us(happened_at)), 0) // 3600000000 AS longest_delay_hours
FROM delivered
GROUP BY feed, week_start
