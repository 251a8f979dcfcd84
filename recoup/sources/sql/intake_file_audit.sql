-- uses: delivered_headers, judged_lines
SELECT file_name, missing_columns,
       count(line_no) AS data_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'refused') AS refused_lines,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
       count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
       count(*) FILTER (verdict = 'no_key') AS no_key_lines,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines
FROM delivered_headers LEFT JOIN judged_lines USING (file_name)
GROUP BY ALL
