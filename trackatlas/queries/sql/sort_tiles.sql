SELECT concat_ws('-', tile_x, tile_y, z) AS row_key, z, count(*) AS lit
FROM pixel_pyramid
GROUP BY ALL
ORDER BY z, row_key
