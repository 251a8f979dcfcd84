-- The isotonic fit by its min-max formula: over the runs of bands around each band, the lowest of the highest rates.
-- uses: borrower_profiles
WITH bands AS (
    SELECT floor(ext_score_avg * 1000 + 0.5)::BIGINT AS score_band, count(*) AS borrowers,
           sum(target)::BIGINT AS defaults
    FROM borrower_profiles
    WHERE target IN (0, 1) AND isfinite(ext_score_avg)
    GROUP BY ALL
), runs AS (
    SELECT head.score_band AS first_band, tail.score_band,
           sum(tail.defaults) OVER run / sum(tail.borrowers) OVER run AS rate
    FROM bands AS head JOIN bands AS tail ON tail.score_band >= head.score_band
    WINDOW run AS (PARTITION BY head.score_band ORDER BY tail.score_band)
), highest AS (
    SELECT score_band, max(rate) OVER (PARTITION BY first_band ORDER BY score_band DESC) AS rate FROM runs
)
SELECT bands.*, min(rate) AS calibrated_rate FROM bands JOIN highest USING (score_band) GROUP BY ALL
