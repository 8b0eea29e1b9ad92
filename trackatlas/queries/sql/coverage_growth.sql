WITH visits AS (
    SELECT DISTINCT z, tile_x, tile_y, px, py,
        CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_date
    FROM point_levels JOIN gps_files USING (file_id)
),
days AS (
    SELECT z, arrival_date, count(*) AS touched,
        count(*) FILTER (arrival_date = first_date) AS new_lit
    FROM (
        SELECT *, min(arrival_date) OVER (PARTITION BY z, tile_x, tile_y, px, py) AS first_date
        FROM visits
    )
    GROUP BY ALL
)
SELECT *, CAST(sum(new_lit) OVER (PARTITION BY z ORDER BY arrival_date) AS BIGINT) AS total_lit
FROM days
