-- uses: loan_states
SELECT * EXCLUDE (is_deleted)
FROM loan_states
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT is_deleted
