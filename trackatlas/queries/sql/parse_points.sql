SELECT file_id, line_no, lat_e7, lon_e7 FROM points
