WITH tracked AS (
    SELECT point_id, device_id, fixed_at,
        sin(radians((lead(lat_e7) OVER track - lat_e7) / 1e7) / 2) ** 2
            + cos(radians(lat_e7 / 1e7)) * cos(radians(lead(lat_e7) OVER track / 1e7))
            * sin(radians((lead(lon_e7) OVER track - lon_e7) / 1e7) / 2) ** 2 AS haversine,
        (epoch_us(lead(fixed_at) OVER track) - epoch_us(fixed_at)) / 1e6 AS seconds
    FROM fixes
    WHERE device_id IS NOT NULL AND fixed_at IS NOT NULL
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
),
speeds AS (
    SELECT point_id, speed_out,
        lag(speed_out) OVER (PARTITION BY device_id ORDER BY fixed_at, point_id) AS speed_in
    FROM (
        SELECT *,
            2 * 6371000 * asin(sqrt(if(haversine > 1, 1, haversine)))
                / greatest(seconds, 1) AS speed_out
        FROM tracked
    )
)
SELECT point_id, speed_in, speed_out, coalesce(speed_in > 70 AND speed_out > 70, false) AS is_jump
FROM fixes LEFT JOIN speeds USING (point_id)
