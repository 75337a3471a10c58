SELECT topic, partition_id, count(*) AS deliveries, count(DISTINCT msg_offset) AS records,
    count(*) - count(DISTINCT msg_offset) AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS holes,
    sum(skipped)::BIGINT AS missing_offsets, max(skipped) AS largest_hole
FROM (
    SELECT *, greatest(0, msg_offset - 1 - lag(msg_offset) OVER in_order) AS skipped
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
GROUP BY ALL
