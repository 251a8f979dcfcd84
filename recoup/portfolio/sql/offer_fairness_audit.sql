-- uses: borrower_offers
WITH members AS (
    SELECT offer_type, unnest(['gender', 'age', 'region']) AS attribute,
           coalesce(unnest([
               upper(trim(code_gender, ' ')),
               CASE WHEN age_years >= 60 THEN '60+' WHEN age_years >= 45 THEN '45-59' WHEN age_years >= 30 THEN '30-44'
                    WHEN age_years < 30 THEN 'under 30' END,
               region_rating_client::VARCHAR
           ]), 'unknown') AS group_label
    FROM borrower_offers
), overall AS (
    SELECT attribute, offer_type, count(*) / (SELECT count(*) FROM borrower_offers) AS share FROM members GROUP BY 1, 2
)
SELECT attribute, group_label, overall.offer_type, count(*) AS group_borrowers,
       count(*) FILTER (members.offer_type = overall.offer_type) AS offered,
       offered / group_borrowers AS offer_rate,
       offer_rate / any_value(share) AS rate_ratio
FROM members JOIN overall USING (attribute)
GROUP BY 1, 2, 3
