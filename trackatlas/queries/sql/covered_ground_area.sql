SELECT 91 - uy // 1200 AS north_deg, count(*) AS pixels,
    sum(6371 ** 2 * pi() / 216000 * (sin(radians(top)) - sin(radians(bottom)))) AS area_km2
FROM (
    SELECT DISTINCT ux, uy,
        greatest(-90, least(90, 91 - uy / 1200)) AS top,
        greatest(-90, least(90, 91 - (uy + 1) / 1200)) AS bottom
    FROM points
)
GROUP BY ALL
