-- uses: messages
SELECT topic, server_id, count(*) AS estimated_messages,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_total
FROM messages
WHERE server_id IS NOT NULL
GROUP BY topic, server_id
QUALIFY estimated_messages * 20 >= topic_total
