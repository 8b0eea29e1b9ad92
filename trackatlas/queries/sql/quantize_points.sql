SELECT file_id, line_no, lat_q, lon_q FROM points
