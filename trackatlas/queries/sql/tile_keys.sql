SELECT DISTINCT concat_ws('-', tile_x, tile_y, z) AS row_key, tile_x, tile_y, z FROM point_levels
