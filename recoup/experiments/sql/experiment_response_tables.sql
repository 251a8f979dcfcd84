-- uses: trial_rows
SELECT experiment_id,
       count(*) FILTER (NOT treated AND yes = 1)::DOUBLE AS a, count(*) FILTER (NOT treated AND yes = 0)::DOUBLE AS b,
       count(*) FILTER (treated AND yes = 1)::DOUBLE AS c, count(*) FILTER (treated AND yes = 0)::DOUBLE AS d
FROM trial_rows
GROUP BY experiment_id
