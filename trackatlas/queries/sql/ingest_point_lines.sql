SELECT file_id, line_no,
    if(fault IS NULL, lat_e7, NULL) AS lat_e7,
    if(fault IS NULL, lon_e7, NULL) AS lon_e7,
    fault
FROM checked_lines
