-- uses: messages
SELECT if(metric = 'net', 'net', 'disk') AS target, "timestamp", server_id, metric, value
FROM messages
WHERE topic IN ('topic-net', 'topic-disk') AND metric IS NOT NULL
