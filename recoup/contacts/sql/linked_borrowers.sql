-- Each loan takes over the lowest label among the loans of its contact points until nothing changes.
WITH RECURSIVE uses AS (
    SELECT DISTINCT sk_id_curr, contact_point_id
    FROM contact_attempts
    WHERE sk_id_curr IS NOT NULL AND contact_point_id IS NOT NULL AND outcome IS DISTINCT FROM 'wrong_person'
), labels (sk_id_curr, group_id) USING KEY (sk_id_curr) AS (
    SELECT DISTINCT sk_id_curr, sk_id_curr FROM uses
    UNION ALL
    SELECT uses.sk_id_curr, min(offered)
    FROM (SELECT contact_point_id, min(group_id) AS offered FROM labels JOIN uses USING (sk_id_curr) GROUP BY ALL)
    JOIN uses USING (contact_point_id)
    JOIN recurring.labels AS held ON held.sk_id_curr = uses.sk_id_curr AND offered < held.group_id
    GROUP BY uses.sk_id_curr
)
SELECT sk_id_curr, group_id, count(*) OVER linked AS group_size, (count(DISTINCT arm) OVER linked)::INT AS arms_in_group
FROM labels LEFT JOIN enrolments USING (sk_id_curr)
WINDOW linked AS (PARTITION BY group_id)
