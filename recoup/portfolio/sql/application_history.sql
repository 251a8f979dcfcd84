-- uses: loan_states
WITH instants AS (
    SELECT sk_id_curr, changed_at, is_deleted,
           struct_pack(*COLUMNS(* EXCLUDE (sk_id_curr, update_id, changed_at, is_deleted))) AS fields
    FROM loan_states
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM instants
    WINDOW loan AS (PARTITION BY sk_id_curr ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER loan OR fields IS DISTINCT FROM lag(fields) OVER loan
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY sk_id_curr ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT sk_id_curr, row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at NULLS FIRST)::INT AS version_no,
       changed_at AS valid_from, valid_to, fields.*
FROM periods
WHERE NOT is_deleted
