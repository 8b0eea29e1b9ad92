WITH versions AS (
    SELECT DISTINCT * EXCLUDE (payload), md5(payload) AS payload_md5,
        max(loaded_at) OVER (PARTITION BY load_id)
            >= TIMESTAMPTZ '2024-03-20 00:00:00+00' AS is_undone
    FROM tile_store
),
ranked AS (
    SELECT *,
        row_number() OVER (slot ORDER BY loaded_at DESC, load_id DESC) AS age_rank,
        count(*) FILTER (is_undone) OVER slot AS undone
    FROM versions
    WINDOW slot AS (PARTITION BY row_key, col_family, qualifier)
)
SELECT row_key, col_family, qualifier,
    CASE WHEN is_undone THEN 'removed' WHEN age_rank = 1 THEN 'kept' ELSE 'reverted' END AS outcome,
    if(is_undone, NULL, load_id) AS load_id,
    if(is_undone, NULL, payload_md5) AS payload_md5,
    undone
FROM ranked
WINDOW slot AS (PARTITION BY row_key, col_family, qualifier)
QUALIFY row_number() OVER (slot ORDER BY is_undone, age_rank) = 1
