SELECT DISTINCT lat_q, lon_q, shift_x, shift_y FROM points
