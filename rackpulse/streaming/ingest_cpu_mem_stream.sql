-- uses: messages
SELECT metric AS target, "timestamp" AS ts, server_id, value
FROM messages
WHERE topic IN ('topic-cpu', 'topic-mem') AND metric IN ('cpu', 'mem')
