-- uses: borrower_profiles
WITH objects AS (
    SELECT config_name, config_json::JSON AS config
    FROM risk_configs
    WHERE CASE WHEN json_valid(config_json) THEN json_type(config_json) = 'OBJECT' END
), entries AS (
    SELECT config_name, key, arg_max(type, id) AS type, arg_max(value, id) AS value
    FROM objects, json_each(config)
    GROUP BY ALL
), configs AS (
    SELECT config_name,
           coalesce(max(try_cast(value AS DOUBLE)) FILTER (key = 'low_min_ext_score'), 65e-2) AS low_min_ext_score,
           coalesce(max(try_cast(value AS DOUBLE)) FILTER (key = 'high_max_ext_score'), 45e-2) AS high_max_ext_score
    FROM objects LEFT JOIN entries USING (config_name)
    GROUP BY config_name
    HAVING count(*) FILTER (key NOT IN ('low_min_ext_score', 'high_max_ext_score')) = 0
       AND count(*) FILTER (type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) = 0
       AND high_max_ext_score < low_min_ext_score
)
SELECT configs.*, p.risk_tier AS default_tier,
       CASE WHEN ext_score_avg >= low_min_ext_score THEN 'Low' WHEN ext_score_avg < high_max_ext_score THEN 'High'
            ELSE 'Medium' END AS risk_tier,
       count(*) AS borrowers
FROM configs, borrower_profiles AS p
GROUP BY ALL
