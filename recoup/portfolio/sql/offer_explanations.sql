-- uses: borrower_offers, unfilled_offers, clean_applications
SELECT sk_id_curr, o.offer_type, o.discount_pct, o.urgency_flag, o.dpd_bucket,
       CASE WHEN o.target = 0 AND o.ext_score_avg >= 6e-1 THEN 'no payment difficulties, score at least 0.6'
            WHEN o.target = 0 AND o.ext_score_avg < 6e-1 THEN 'no payment difficulties, score below 0.6'
            WHEN o.target = 1 AND o.ext_score_avg >= 5e-1 THEN 'payment difficulties, score at least 0.5'
            WHEN o.target = 1 AND o.ext_score_avg < 5e-1 AND o.dti IS NOT NULL
            THEN format('payment difficulties, score below 0.5, instalment {} 35% of income',
                        if(o.dti > 35e-2, 'above', 'at most'))
            ELSE 'too little is known' END AS bucket_reason,
       o.risk_tier,
       CASE WHEN o.ext_score_avg >= 65e-2 THEN 'score at least 0.65'
            WHEN o.ext_score_avg >= 45e-2 THEN 'score from 0.45 to below 0.65'
            WHEN o.ext_score_avg IS NOT NULL THEN 'score below 0.45'
            ELSE 'no score' END AS tier_reason,
       (3 - list_count([ext_source_1, ext_source_2, ext_source_3]))::INT AS filled_scores,
       (o.offer_type, o.discount_pct, o.urgency_flag) <> (u.offer_type, u.discount_pct, u.urgency_flag) AS rests_on_fill
FROM borrower_offers AS o JOIN unfilled_offers AS u USING (sk_id_curr) JOIN clean_applications USING (sk_id_curr)
