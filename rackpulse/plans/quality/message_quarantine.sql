-- uses: messages
SELECT DISTINCT topic, partition_id, msg_offset, reason, payload
FROM messages
WHERE reason IS NOT NULL
