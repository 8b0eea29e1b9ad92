WITH RECURSIVE reached AS (
    SELECT 0 AS depth, gx, gy, count(*) OVER () AS node_points FROM points
    UNION ALL
    SELECT depth + 1, gx, gy, count(*) OVER (PARTITION BY gx >> (18 - depth), gy >> (18 - depth))
    FROM reached WHERE node_points > 500 AND depth < 19
)
SELECT depth, gx >> (19 - depth) AS node_x, gy >> (19 - depth) AS node_y,
    count(*) AS points, count(DISTINCT (gx, gy)) AS lit
FROM reached
WHERE node_points <= 500 OR depth = 19
GROUP BY ALL
