-- uses: good_messages, landed_cells
SELECT DISTINCT topic, partition_id, msg_offset, metric, server_id, ts_sec, value
FROM (SELECT *, "timestamp" AS time_text FROM good_messages)
ANTI JOIN landed_cells USING (metric, server_id, time_text)
