SELECT z, tile_x, tile_y, px, py FROM pixel_pyramid
