-- Each delivered file's column names, and the required ones that it lacks.
-- uses: delivered_fields
WITH required (name, kind) AS (
    VALUES ('sk_id_curr', 'bigint'), ('target', 'int'), ('amt_credit', 'double'), ('amt_annuity', 'double'),
           ('amt_income_total', 'double'), ('days_birth', 'int'), ('days_employed', 'int'), ('code_gender', 'text'),
           ('name_contract_type', 'text'), ('amt_goods_price', 'double'), ('cnt_fam_members', 'double'),
           ('region_rating_client', 'int'), ('ext_source_1', 'double'), ('ext_source_2', 'double'),
           ('ext_source_3', 'double')
), headers AS (
    SELECT file_name, coalesce(any_value([lower(f) FOR f IN fields]) FILTER (line_no = 1), []) AS names
    FROM delivered_fields
    GROUP BY file_name
)
SELECT file_name, names,
       (SELECT list(required) FROM required) AS required_columns,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM required WHERE NOT list_contains(names, name))
           AS missing_columns
FROM headers
