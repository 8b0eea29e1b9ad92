SELECT point_id, lat_q, lon_q, tile_x, tile_y, concat(tile_x, '-', tile_y, '-0') AS tile_key,
    shift_x, shift_y, px, py
FROM fixes
