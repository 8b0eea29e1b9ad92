SELECT CAST(lit_ground.ux + dx AS INT) AS ux, CAST(lit_ground.uy + dy AS INT) AS uy,
    CAST(min(abs(dx) + abs(dy)) AS INT) AS dist
FROM lit_ground, range(-8, 9) AS across(dx), range(-8, 9) AS down(dy)
WHERE abs(dx) + abs(dy) <= 8
GROUP BY ALL
