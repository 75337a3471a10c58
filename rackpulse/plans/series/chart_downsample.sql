-- uses: readings
SELECT metric, server_id, ts_sec, floor(ts_sec / 300)::BIGINT * 300 AS bucket_start, value,
    row_number() OVER (bucket ORDER BY ts_sec) = 1 AS is_first,
    row_number() OVER (bucket ORDER BY ts_sec DESC) = 1 AS is_last,
    row_number() OVER (bucket ORDER BY value, ts_sec) = 1 AS is_min,
    row_number() OVER (bucket ORDER BY value DESC, ts_sec) = 1 AS is_max
FROM readings
WINDOW bucket AS (PARTITION BY metric, server_id, floor(ts_sec / 300))
QUALIFY is_first OR is_last OR is_min OR is_max
