-- uses: good_messages, thresholds
SELECT server_id, metric, ts_sec, value, value > threshold AS above_threshold
FROM good_messages JOIN thresholds USING (metric)
QUALIFY row_number() OVER (
    PARTITION BY server_id, metric
    ORDER BY ts_sec DESC, appended_at DESC, topic DESC, partition_id DESC, msg_offset DESC) = 1
