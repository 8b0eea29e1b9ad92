SELECT file_id, file_name,
    count(line_no) AS total_lines,
    count(fault) AS bad_lines,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line_no,
    arg_min(line, line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    count(fault) = 0 AS accepted
FROM gps_files FULL JOIN checked_lines USING (file_id)
GROUP BY ALL
