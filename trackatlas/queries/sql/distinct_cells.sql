SELECT DISTINCT lat_q, lon_q FROM points
