SELECT lat_q, lon_q, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM fixes
GROUP BY ALL
