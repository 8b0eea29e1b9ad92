WITH kernel(step, share) AS (VALUES (-2, 1), (-1, 4), (0, 6), (1, 4), (2, 1))
SELECT cells.ux + across.step AS ux, cells.uy + down.step AS uy,
    sum(across.share * down.share / 256) AS heat
FROM (SELECT DISTINCT lat_q, lon_q, ux, uy FROM points) AS cells, kernel AS across, kernel AS down
GROUP BY ALL
