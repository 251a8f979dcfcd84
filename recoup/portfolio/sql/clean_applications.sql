-- uses: loan_rows
SELECT * EXCLUDE (update_id, changed_at, is_deleted, received_at) FROM loan_rows WHERE update_id IS NULL
