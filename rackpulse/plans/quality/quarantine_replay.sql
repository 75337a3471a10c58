-- uses: message_quarantine, unwrapped_messages
WITH mended AS (
    SELECT DISTINCT topic, partition_id, msg_offset, faulty.reason, decodes, server_id, value,
        coalesce(
            translate(trim(metric, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            nullif(regexp_extract(topic, '^topic-(cpu|mem|net|disk)$', 1), '')) AS metric,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                AND "timestamp" >= '0001'
            THEN epoch(try_cast("timestamp"[:19] AS TIMESTAMP))::BIGINT ELSE ts_sec END AS ts_sec
    FROM message_quarantine faulty JOIN unwrapped_messages USING (topic, partition_id, msg_offset)
)
SELECT topic, partition_id, msg_offset, reason,
    CASE WHEN NOT decodes THEN 'undecodable'
        WHEN metric IS NULL THEN 'no_metric'
        WHEN metric NOT IN ('cpu', 'mem', 'net', 'disk') THEN 'unknown_metric'
        WHEN server_id IS NULL THEN 'no_server'
        WHEN ts_sec IS NULL THEN 'bad_time'
        WHEN value IS NULL THEN 'bad_value' END AS remaining_reason,
    if(remaining_reason IS NULL, metric, NULL) AS metric,
    if(remaining_reason IS NULL, server_id, NULL) AS server_id,
    if(remaining_reason IS NULL, ts_sec, NULL) AS ts_sec,
    if(remaining_reason IS NULL, value, NULL) AS value
FROM mended
