SELECT tile_x, tile_y, px, py, CAST(count(*) AS INT) AS neighbours
FROM lit_pixels, range(-1, 2) AS across(dx), range(-1, 2) AS down(dy)
WHERE (dx != 0 OR dy != 0)
  AND (1200 * tile_x + px + dx, 1200 * tile_y + py + dy) IN (SELECT ux, uy FROM lit_ground)
GROUP BY ALL
