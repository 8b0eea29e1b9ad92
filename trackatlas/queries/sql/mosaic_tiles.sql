SELECT tile_x // 2 AS parent_x, tile_y // 2 AS parent_y,
    px + 1201 * (tile_x % 2) AS mx, py + 1201 * (tile_y % 2) AS my
FROM lit_pixels
