-- Every state that a loan has had. The application has no time and so comes first.
-- uses: loan_rows
SELECT * EXCLUDE (received_at) FROM loan_rows
