-- uses: good_messages
SELECT DISTINCT metric, server_id, ts_sec, value, make_timestamp(ts_sec * 1000000)::DATE AS day
FROM good_messages
