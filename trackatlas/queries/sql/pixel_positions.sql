SELECT DISTINCT lat_q, lon_q, px, py FROM points
