SELECT z, count(*) AS tiles, CAST(sum(tile_lit) AS BIGINT) AS lit, max(tile_lit) AS max_tile_lit,
    count(*) * 1442401 AS raw_bytes
FROM (SELECT z, tile_x, tile_y, count(DISTINCT (px, py)) AS tile_lit FROM point_levels GROUP BY ALL)
GROUP BY z
