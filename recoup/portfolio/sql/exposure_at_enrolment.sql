-- uses: loan_rows
WITH known AS (
    SELECT loan_rows.* FROM loan_rows JOIN enrolments USING (sk_id_curr)
    WHERE update_id IS NULL OR greatest(changed_at, received_at) <= enrolled_at
), latest AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT sk_id_curr, arm,
       CASE WHEN is_deleted IS NULL THEN 'unknown' WHEN is_deleted THEN 'deleted' WHEN update_id IS NULL THEN 'original'
            ELSE 'updated' END AS loan_state,
       update_id,
       if(is_deleted, NULL, COLUMNS('^(target|amt_credit|amt_annuity|amt_income_total|ext_source_2)$')) AS "\0"
FROM enrolments LEFT JOIN latest USING (sk_id_curr)
