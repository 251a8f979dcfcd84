-- Every delivered line, split into unquoted fields.
SELECT file_name, line_no, line_text,
       [CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM intake_lines
