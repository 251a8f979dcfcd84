-- uses: trial_rows
SELECT coalesce(sum(responded) FILTER (NOT treated), 0)::DOUBLE AS a, count(*) FILTER (NOT treated) - a AS b,
       coalesce(sum(responded) FILTER (treated), 0)::DOUBLE AS c, count(*) FILTER (treated) - c AS d
FROM trial_rows
