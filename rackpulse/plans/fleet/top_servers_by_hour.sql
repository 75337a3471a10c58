-- uses: readings
WITH peaks AS (
    SELECT *, floor(ts_sec / 3600)::BIGINT * 3600 AS hour_start
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY metric, hour_start, server_id ORDER BY value DESC, ts_sec) = 1
)
SELECT metric, hour_start, (row_number() OVER ranking)::INT AS place, server_id,
    value AS peak_value, ts_sec AS peak_at
FROM peaks
WINDOW ranking AS (PARTITION BY metric, hour_start ORDER BY value DESC, ts_sec, server_id)
QUALIFY place <= 5
