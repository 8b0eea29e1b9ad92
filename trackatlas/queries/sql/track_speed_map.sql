WITH steps AS (
    SELECT device_id, gx, gy,
        (epoch_us(fixed_at) - epoch_us(lag(fixed_at) OVER track)) / 1e6 AS seconds,
        2 * 6371000 * asin(sqrt(list_min([1,
            sin(radians((lat_e7 - lag(lat_e7) OVER track) / 1e7) / 2) ** 2
                + cos(radians(lat_e7 / 1e7)) * cos(radians(lag(lat_e7) OVER track / 1e7))
                * sin(radians((lon_e7 - lag(lon_e7) OVER track) / 1e7) / 2) ** 2
        ]))) / seconds AS speed
    FROM fixes
    WHERE device_id IS NOT NULL AND fixed_at IS NOT NULL
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
)
SELECT z, gx // factor // 1201 AS tile_x, gy // factor // 1201 AS tile_y,
    gx // factor % 1201 AS px, gy // factor % 1201 AS py,
    count(*) AS moves, count(DISTINCT device_id) AS devices, median(speed) AS median_speed
FROM steps, levels
WHERE seconds BETWEEN 1 AND 60 AND speed <= 70
GROUP BY ALL
