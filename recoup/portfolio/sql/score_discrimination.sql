-- uses: clean_applications, borrower_profiles
WITH scores AS (
    SELECT a.target, unnest(['ext_source_1', 'ext_source_2', 'ext_source_3', 'ext_score_avg']) AS score_name,
           unnest([ext_source_1, ext_source_2, ext_source_3, ext_score_avg]) AS score
    FROM clean_applications AS a JOIN borrower_profiles USING (sk_id_curr)
), ranked AS (
    SELECT *, (rank() OVER upto + count(*) OVER upto) / 2 AS mid_rank,
           sum(target) OVER upto / nullif(sum(target) OVER everyone, 0)
               - sum(1 - target) OVER upto / nullif(sum(1 - target) OVER everyone, 0) AS gap
    FROM scores
    WHERE target IN (0, 1) AND score IS NOT NULL
    WINDOW everyone AS (PARTITION BY score_name), upto AS (PARTITION BY score_name ORDER BY score)
)
SELECT score_name,
       count(*) FILTER (target = 0) AS good_borrowers,
       count(*) FILTER (target = 1) AS bad_borrowers,
       (sum(mid_rank) FILTER (target = 0) - good_borrowers * (good_borrowers + 1) / 2)
           / nullif(good_borrowers * bad_borrowers, 0) AS auc,
       max(abs(gap)) AS ks_statistic
FROM unnest(['ext_source_1', 'ext_source_2', 'ext_source_3', 'ext_score_avg']) AS t(score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
