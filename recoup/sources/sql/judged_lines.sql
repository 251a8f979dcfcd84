-- Every data line of the delivered files, with its verdict and its fields by column name.
-- uses: delivered_headers, delivered_fields
WITH cells AS (
    SELECT file_name, line_no, required.name, required.kind, fields[list_position(names, required.name)] AS raw
    FROM delivered_fields JOIN delivered_headers USING (file_name), unnest(required_columns) AS t(required)
    WHERE line_no > 1
), known AS (
    SELECT *,
           CASE WHEN raw NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN raw END AS text,
           CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(raw) AS DOUBLE) END AS number
    FROM cells
), records AS (
    SELECT file_name, line_no, map(list(name ORDER BY name), list(text ORDER BY name)) AS field,
           bool_and(text IS NULL OR kind = 'text' OR coalesce(CASE kind
               WHEN 'double' THEN isfinite(number)
               WHEN 'int' THEN number = floor(number) AND number BETWEEN -2147483648 AND 2147483647
               ELSE number = floor(number) AND abs(number) <= 9223372036854775807 END, false)) AS numbers_fit
    FROM known
    GROUP BY ALL
)
SELECT file_name, line_no, field,
       CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN missing_columns <> '' THEN 'refused'
            WHEN len(fields) <> len(names) THEN 'bad_shape'
            WHEN NOT numbers_fit THEN 'bad_number'
            WHEN field['sk_id_curr'] IS NULL THEN 'no_key'
            ELSE 'accepted' END AS verdict
FROM records JOIN delivered_fields USING (file_name, line_no) JOIN delivered_headers USING (file_name)
