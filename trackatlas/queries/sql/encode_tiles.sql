SELECT row_key, CAST(strlen(raster) AS INT) AS raw_bytes, md5(raster) AS raster_md5
FROM (
    SELECT concat(tile_x, '-', tile_y, '-0') AS row_key,
        string_agg(repeat(chr(0), dark_before) || chr(1), '' ORDER BY idx)
            || repeat(chr(0), 1442400 - max(idx)) AS raster
    FROM (
        SELECT *, idx - 1 - lag(idx, 1, -1) OVER tile AS dark_before
        FROM (SELECT tile_x, tile_y, px + 1201 * py AS idx FROM lit_pixels)
        WINDOW tile AS (PARTITION BY tile_x, tile_y ORDER BY idx)
    )
    GROUP BY tile_x, tile_y
)
