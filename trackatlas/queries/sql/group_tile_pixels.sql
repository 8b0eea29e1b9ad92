SELECT tile_x, tile_y,
    CAST(sum(pixel_cells) AS BIGINT) AS cells,
    list({px: px, py: py, cells: pixel_cells} ORDER BY py, px) AS pixels
FROM (
    SELECT tile_x, tile_y, px, py, count(DISTINCT (lat_q, lon_q)) AS pixel_cells
    FROM points GROUP BY ALL
)
GROUP BY ALL
