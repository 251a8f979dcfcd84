WITH decided AS (
    SELECT attempt_id, sk_id_curr, contact_point_id, attempted_at,
           max({'changed_at': changed_at, 'is_opt_out': NOT is_allowed}) AS in_force,
           max({'changed_at': changed_at, 'is_opt_out': NOT is_allowed}) FILTER (c.logged_at <= attempted_at) AS known
    FROM contact_attempts JOIN consent_changes AS c USING (contact_point_id)
    WHERE is_allowed IS NOT NULL AND changed_at <= attempted_at
    GROUP BY ALL
)
SELECT attempt_id, sk_id_curr, contact_point_id, attempted_at,
       in_force.changed_at AS opted_out_at, coalesce(known.is_opt_out, false) AS was_known
FROM decided
WHERE in_force.is_opt_out
