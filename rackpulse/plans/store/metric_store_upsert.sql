-- uses: readings, good_messages
WITH winners AS (
    SELECT * FROM good_messages
    QUALIFY row_number() OVER (
        PARTITION BY metric, server_id, ts_sec
        ORDER BY appended_at DESC, topic DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT metric, server_id, ts_sec, coalesce(winners.value, readings.value) AS value,
    CASE WHEN readings.value IS NULL THEN 'inserted'
        WHEN readings.value <> winners.value THEN 'updated'
        ELSE 'unchanged' END AS action
FROM readings FULL JOIN winners USING (metric, server_id, ts_sec)
