-- One row of nulls is added and left out of the counts, so that an empty table still lists every field.
-- uses: clean_applications
WITH a AS (
    SELECT * FROM clean_applications UNION ALL BY NAME SELECT NULL AS sk_id_curr
), cells (column_name, number, text, valid) AS (
    SELECT 'target', target::DOUBLE, NULL::VARCHAR, target IN (0, 1) FROM a
    UNION ALL SELECT 'amt_credit', amt_credit, NULL, amt_credit > 0 FROM a
    UNION ALL SELECT 'amt_annuity', amt_annuity, NULL, amt_annuity > 0 FROM a
    UNION ALL SELECT 'amt_income_total', amt_income_total, NULL, amt_income_total > 0 FROM a
    UNION ALL SELECT 'days_birth', days_birth, NULL, days_birth < 0 FROM a
    UNION ALL SELECT 'days_employed', days_employed, NULL, days_birth IS NULL OR days_employed >= days_birth FROM a
    UNION ALL SELECT 'code_gender', NULL, code_gender, code_gender IN ('F', 'M', 'X') FROM a
    UNION ALL SELECT 'name_contract_type', NULL, name_contract_type,
                     name_contract_type IN ('Cash loans', 'Revolving loans') FROM a
    UNION ALL SELECT 'amt_goods_price', amt_goods_price, NULL, amt_goods_price > 0 FROM a
    UNION ALL SELECT 'cnt_fam_members', cnt_fam_members, NULL, cnt_fam_members >= 1 FROM a
    UNION ALL SELECT 'region_rating_client', region_rating_client, NULL, region_rating_client IN (1, 2, 3) FROM a
    UNION ALL SELECT 'ext_source_1', ext_source_1, NULL, ext_source_1 BETWEEN 0 AND 1 FROM a
    UNION ALL SELECT 'ext_source_2', ext_source_2, NULL, ext_source_2 BETWEEN 0 AND 1 FROM a
    UNION ALL SELECT 'ext_source_3', ext_source_3, NULL, ext_source_3 BETWEEN 0 AND 1 FROM a
)
SELECT column_name,
       count(*) - 1 AS total_rows,
       total_rows - count(number) - count(text) AS missing_rows,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_values,
       count(*) FILTER (NOT valid) AS invalid_rows,
       min(number) AS min_value,
       max(number) AS max_value
FROM cells
GROUP BY column_name
