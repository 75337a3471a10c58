-- uses: readings
SELECT metric, server_id, ts_sec, make_timestamp(ts_sec * 1000000)::DATE AS day, value, copies
FROM readings
