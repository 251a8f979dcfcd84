-- The last accepted line of each delivered loan.
-- uses: scan_applications
SELECT * FROM scan_applications
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY file_name DESC, line_no DESC) = 1
