SELECT gx // 1201 AS tile_x, gy // 1201 AS tile_y, gx % 1201 AS px, gy % 1201 AS py,
    CAST(count(*) AS INT) AS lit_below
FROM (SELECT (1201 * tile_x + px) // 2 AS gx, (1201 * tile_y + py) // 2 AS gy FROM lit_pixels)
GROUP BY ALL
