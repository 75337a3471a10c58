-- uses: messages
SELECT topic, partition_id, floor(appended_sec / 60)::BIGINT * 60 AS minute_start,
    count(*) AS deliveries,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    coalesce(max(strlen(payload)), 0) AS largest_payload,
    count(*) FILTER (NOT decodes) AS undecodable
FROM messages
GROUP BY ALL
