SELECT tile_x, tile_y, to_timestamp(floor(epoch(fixed_at) / 3600) * 3600) AS hour_start,
    count(*) AS fixes, count(DISTINCT device_id) AS devices, count(DISTINCT (px, py)) AS lit
FROM fixes
WHERE epoch_us(received_at) - epoch_us(fixed_at) BETWEEN 0 AND 3600000000
GROUP BY ALL
