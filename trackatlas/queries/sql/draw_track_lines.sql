WITH moves AS (
    SELECT ux, uy, lead(ux) OVER track - ux AS dx, lead(uy) OVER track - uy AS dy,
        epoch_us(lead(fixed_at) OVER track) - epoch_us(fixed_at) AS micros
    FROM fixes
    WHERE device_id IS NOT NULL AND fixed_at IS NOT NULL
    WINDOW track AS (PARTITION BY device_id ORDER BY fixed_at, point_id)
),
steps AS (
    SELECT *, unnest(range(n + 1)) AS i
    FROM (SELECT *, greatest(abs(dx), abs(dy)) AS n FROM moves)
    WHERE micros <= 60000000 AND n BETWEEN 1 AND 20
),
marks(ux, uy, is_fix) AS (
    SELECT ux, uy, true FROM fixes
    UNION ALL
    SELECT ux + CAST(floor((2 * i * dx + n) / (2 * n)) AS INT),
        uy + CAST(floor((2 * i * dy + n) / (2 * n)) AS INT), false
    FROM steps
)
SELECT ux, uy, count(*) FILTER (is_fix) AS fixes, count(*) FILTER (NOT is_fix) AS segments
FROM marks
GROUP BY ALL
