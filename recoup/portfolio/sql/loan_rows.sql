-- The applications and, once each, their updates, with NaN as null.
SELECT sk_id_curr, target,
       if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
       if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
       if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
       days_birth, days_employed, code_gender, name_contract_type,
       if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
       if(isnan(cnt_fam_members), NULL, cnt_fam_members) AS cnt_fam_members,
       region_rating_client,
       if(isnan(ext_source_1), NULL, ext_source_1) AS ext_source_1,
       if(isnan(ext_source_2), NULL, ext_source_2) AS ext_source_2,
       if(isnan(ext_source_3), NULL, ext_source_3) AS ext_source_3,
       update_id, changed_at, coalesce(is_deleted, false) AS is_deleted, received_at
FROM (SELECT * FROM applications UNION ALL BY NAME SELECT DISTINCT * FROM application_updates)
