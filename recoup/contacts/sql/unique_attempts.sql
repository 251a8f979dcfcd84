-- Each attempt once, with its channel tidied and the contact window in which it was made.
SELECT DISTINCT * EXCLUDE (agent_note) REPLACE (upper(trim(channel, ' ')) AS channel),
       CASE WHEN hour(attempted_at) IN (9, 10) THEN 'Morning (9-11 AM)'
            WHEN hour(attempted_at) IN (14, 15) THEN 'Afternoon (2-4 PM)'
            WHEN hour(attempted_at) IN (18, 19) THEN 'Evening (6-8 PM)' END AS contact_window
FROM contact_attempts
