SELECT file_id, min(file_id) OVER same AS original_id, len(footprint) AS cells,
    count(*) OVER same - 1 AS copies
FROM (
    SELECT file_id, list_sort(list(DISTINCT [lat_q, lon_q])) AS footprint FROM points GROUP BY ALL
)
WINDOW same AS (PARTITION BY footprint)
QUALIFY file_id != original_id
