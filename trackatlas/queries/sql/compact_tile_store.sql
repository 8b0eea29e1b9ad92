SELECT row_key, col_family, qualifier, load_id, loaded_at, md5(payload) AS payload_md5,
    count(*) OVER slot - 1 AS dropped_rows,
    CAST(sum(bytes) OVER slot - bytes AS BIGINT) AS freed_bytes
FROM (SELECT *, coalesce(octet_length(payload), 0) AS bytes FROM tile_store)
WINDOW slot AS (PARTITION BY row_key, col_family, qualifier)
QUALIFY row_number() OVER (slot ORDER BY loaded_at DESC, load_id DESC) = 1
