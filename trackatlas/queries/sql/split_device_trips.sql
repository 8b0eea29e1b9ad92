WITH steps AS (
    SELECT *,
        2 * 6371000 * asin(sqrt(list_min([1,
            sin(radians((lat_e7 - lag(lat_e7) OVER track) / 1e7) / 2) ** 2
                + cos(radians(lat_e7 / 1e7)) * cos(radians(lag(lat_e7) OVER track / 1e7))
                * sin(radians((lon_e7 - lag(lon_e7) OVER track) / 1e7) / 2) ** 2
        ]))) AS step_metres,
        (epoch_us(fixed_at) - epoch_us(lag(fixed_at) OVER track)) / 1e6 AS seconds,
        seconds IS NOT NULL AND step_metres / greatest(seconds, 1) > 70 AS is_fast
    FROM fixes
    WHERE device_id IS NOT NULL AND fixed_at IS NOT NULL
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
),
kept AS (
    FROM steps
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
    QUALIFY NOT (is_fast AND lead(is_fast, 1, false) OVER track)
),
legs AS (
    SELECT device_id, fixed_at, point_id, concat(tile_x, '-', tile_y, '-0') AS row_key,
        2 * 6371000 * asin(sqrt(list_min([1,
            sin(radians((lat_e7 - lag(lat_e7) OVER track) / 1e7) / 2) ** 2
                + cos(radians(lat_e7 / 1e7)) * cos(radians(lag(lat_e7) OVER track / 1e7))
                * sin(radians((lon_e7 - lag(lon_e7) OVER track) / 1e7) / 2) ** 2
        ]))) AS leg,
        epoch_us(fixed_at) - epoch_us(lag(fixed_at) OVER track) AS micros,
        coalesce(leg <= 2000 AND micros <= 3e8, false) AS goes_on
    FROM kept
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER track AS trip_no
    FROM legs
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
)
SELECT device_id, trip_no, min(fixed_at) AS started_at, max(fixed_at) AS ended_at,
    first(row_key ORDER BY fixed_at, point_id) AS start_key,
    last(row_key ORDER BY fixed_at, point_id) AS end_key,
    count(*) AS fixes, sum(if(goes_on, leg, 0)) AS metres
FROM numbered
GROUP BY device_id, trip_no
