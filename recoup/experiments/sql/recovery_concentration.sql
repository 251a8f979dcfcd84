-- uses: trial_rows
WITH sliced AS (
    SELECT arm, amount,
           (row_number() OVER (PARTITION BY arm ORDER BY amount DESC) - 1) * 100 // count(*) OVER (PARTITION BY arm) + 1
               AS place
    FROM trial_rows
)
SELECT arm, place::INT AS slice_no, count(*) AS borrowers, min(amount) AS min_amount, sum(amount) AS amount_recovered,
       sum(sum(amount)) OVER (PARTITION BY arm ORDER BY place) / nullif(sum(sum(amount)) OVER (PARTITION BY arm), 0)
           AS cumulative_share
FROM sliced
GROUP BY arm, place
