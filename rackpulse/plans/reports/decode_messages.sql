-- uses: messages
SELECT topic, partition_id, msg_offset, decodes, "timestamp", server_id, metric, value FROM messages
