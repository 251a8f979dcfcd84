-- uses: judged_lines
SELECT file_name, line_no,
       field['sk_id_curr']::BIGINT AS sk_id_curr,
       field['target']::INT AS target,
       field['amt_credit']::DOUBLE AS amt_credit,
       field['amt_annuity']::DOUBLE AS amt_annuity,
       field['amt_income_total']::DOUBLE AS amt_income_total,
       field['days_birth']::INT AS days_birth,
       field['days_employed']::INT AS days_employed,
       field['code_gender'] AS code_gender,
       field['name_contract_type'] AS name_contract_type,
       field['amt_goods_price']::DOUBLE AS amt_goods_price,
       field['cnt_fam_members']::DOUBLE AS cnt_fam_members,
       field['region_rating_client']::INT AS region_rating_client,
       field['ext_source_1']::DOUBLE AS ext_source_1,
       field['ext_source_2']::DOUBLE AS ext_source_2,
       field['ext_source_3']::DOUBLE AS ext_source_3
FROM judged_lines
WHERE verdict = 'accepted'
