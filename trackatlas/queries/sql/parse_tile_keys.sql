WITH addresses AS (
    SELECT concat_ws('-', x, y, z) AS row_key, CAST(x AS INT) AS tile_x, CAST(y AS INT) AS tile_y,
        z, factor
    FROM levels, range(361) AS columns(x), range(182) AS rows(y)
    WHERE x <= 360 // factor AND y <= 181 // factor
)
SELECT row_key, z IS NOT NULL AS well_formed, tile_x, tile_y, z,
    if(z < 8, concat_ws('-', tile_x // 2, tile_y // 2, z + 1), NULL) AS parent_key,
    tile_x * factor - 180 AS west_deg,
    91 - tile_y * factor AS north_deg
FROM (SELECT DISTINCT row_key FROM tile_store) LEFT JOIN addresses USING (row_key)
