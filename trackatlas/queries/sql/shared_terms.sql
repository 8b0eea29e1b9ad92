-- Terms that the other files of this folder share, in DuckDB's dialect. They are stated as plainly
-- as possible, and on purpose not the way the Spark code computes them.
WITH RECURSIVE
line_fields AS (
    SELECT *,
        regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
            AND regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+') AS has_numbers,
        TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS lat_e7,
        TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS lon_e7
    FROM gps_lines
),
checked_lines AS (
    SELECT file_id, line_no, line, lat_e7, lon_e7,
        CASE WHEN NOT has_numbers THEN 'malformed'
             WHEN lat_e7 IS NULL OR lon_e7 IS NULL THEN 'overflow'
             WHEN lat_e7 NOT BETWEEN -900000000 AND 900000000
               OR lon_e7 NOT BETWEEN -1800000000 AND 1800000000 THEN 'off_globe' END AS fault
    FROM line_fields
),
all_cells AS (
    SELECT *, lat_e7 // 1000 AS lat_q, lon_e7 // 1000 AS lon_q
    FROM (
        SELECT 'line' AS source, file_id, line_no, lat_e7, lon_e7
        FROM checked_lines WHERE fault IS NULL
        UNION ALL BY NAME
        SELECT DISTINCT 'fix' AS source, * FROM gps_feed
    )
    WHERE lat_e7 BETWEEN -900000000 AND 900000000 AND lon_e7 BETWEEN -1800000000 AND 1800000000
),
located AS NOT MATERIALIZED (
    SELECT *,
        CAST(if(lon_q < 0, greatest(0, 179 + lon_q // 10000), 180 + lon_q // 10000) AS INT)
            AS tile_x,
        CAST(if(lat_q > 0, 90, 91) - lat_q // 10000 AS INT) AS tile_y,
        CAST(abs(lon_q) / 10000 AS FLOAT) % 1::FLOAT AS fraction_x,
        CAST(abs(lat_q) / 10000 AS FLOAT) % 1::FLOAT AS fraction_y,
        if(lon_q < 0, 1::FLOAT - fraction_x, fraction_x) AS shift_x,
        if(lat_q > 0, 1::FLOAT - fraction_y, fraction_y) AS shift_y,
        CAST(trunc(shift_x * 1200::FLOAT) AS INT) AS px,
        CAST(trunc(shift_y * 1200::FLOAT) AS INT) AS py,
        1201 * tile_x + px AS gx,
        1201 * tile_y + py AS gy,
        1200 * tile_x + px AS ux,
        1200 * tile_y + py AS uy
    FROM all_cells
),
points AS (SELECT * FROM located WHERE source = 'line'),
fixes AS (SELECT * FROM located WHERE source = 'fix'),
levels AS (SELECT CAST(z AS INT) AS z, CAST(2 ** z AS INT) AS factor FROM range(9) AS numbers(z)),
point_levels AS (
    SELECT file_id, lat_q, lon_q, z,
        gx // factor // 1201 AS tile_x, gy // factor // 1201 AS tile_y,
        gx // factor % 1201 AS px, gy // factor % 1201 AS py
    FROM points, levels
),
lit_pixels AS (
    SELECT DISTINCT tile_x, tile_y, px, py
    FROM base_pixels
    WHERE tile_x BETWEEN 0 AND 360 AND tile_y BETWEEN 0 AND 181
      AND px BETWEEN 0 AND 1200 AND py BETWEEN 0 AND 1200
),
lit_ground AS (SELECT DISTINCT 1200 * tile_x + px AS ux, 1200 * tile_y + py AS uy FROM lit_pixels),
-- One level after another: stitch the four children together, then halve.
pixel_pyramid AS (
    SELECT 0 AS z, * FROM lit_pixels
    UNION
    SELECT z + 1, tile_x // 2, tile_y // 2,
        (px + 1201 * (tile_x % 2)) // 2, (py + 1201 * (tile_y % 2)) // 2
    FROM pixel_pyramid WHERE z < 8
)
