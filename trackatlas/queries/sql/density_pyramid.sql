SELECT z, tile_x, tile_y, px, py, count(*) AS points, count(DISTINCT (lat_q, lon_q)) AS cells
FROM point_levels
GROUP BY ALL
