SELECT DISTINCT lat_q, lon_q, tile_x, tile_y FROM points
