-- uses: loan_states as loans, clean_applications as population, profiled_loans
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS start
    FROM application_updates
), states AS (
    SELECT sk_id_curr, coalesce(changed_at, '-infinity') AS since, update_id,
           if(is_deleted, 'Absent', dpd_bucket) AS bucket
    FROM profiled_loans
), moves AS (
    SELECT start::DATE AS month_start, sk_id_curr,
           coalesce(last(bucket ORDER BY since, update_id) FILTER (since < start), 'Absent') AS from_bucket,
           last(bucket ORDER BY since, update_id) AS to_bucket
    FROM months JOIN states ON since < start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT month_start, from_bucket, to_bucket, count(*) AS borrowers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_bucket) AS roll_rate
FROM moves
WHERE from_bucket <> 'Absent' OR to_bucket <> 'Absent'
GROUP BY 1, 2, 3
