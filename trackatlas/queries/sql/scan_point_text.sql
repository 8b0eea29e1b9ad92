SELECT line FROM gps_lines
