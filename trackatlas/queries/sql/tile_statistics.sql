SELECT concat_ws('-', tile_x, tile_y, z) AS row_key, z,
    count(*) AS points,
    count(DISTINCT (lat_q, lon_q)) AS cells,
    count(DISTINCT file_id) AS files,
    count(DISTINCT (px, py)) AS lit,
    min(px) AS min_px, max(px) AS max_px, min(py) AS min_py, max(py) AS max_py,
    rank() OVER (PARTITION BY z ORDER BY count(*) DESC) AS busy_rank
FROM point_levels
GROUP BY z, tile_x, tile_y
