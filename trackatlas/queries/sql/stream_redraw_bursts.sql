WITH gaps AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER tile) AS micros
    FROM fixes
    WINDOW tile AS (PARTITION BY tile_x, tile_y ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (micros > 600000000) OVER tile AS burst
    FROM gaps
    WINDOW tile AS (PARTITION BY tile_x, tile_y ORDER BY received_at)
)
SELECT concat(tile_x, '-', tile_y, '-0') AS row_key,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(*) AS fixes, count(DISTINCT (px, py)) AS lit
FROM numbered
GROUP BY tile_x, tile_y, burst
