SELECT tile_x, tile_y, concat(tile_x, '-', tile_y, '-0') AS row_key,
    list(px + 1201 * py ORDER BY py, px) AS idxs,
    count(*) AS lit
FROM lit_pixels
GROUP BY ALL
