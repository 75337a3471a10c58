-- uses: messages
SELECT topic, metric,
    CASE WHEN topic IN ('topic-cpu', 'topic-mem') THEN
            CASE WHEN NOT decodes THEN 'quarantine'
                WHEN metric IN ('cpu', 'mem') THEN metric
                ELSE 'dropped' END
        WHEN topic IN ('topic-net', 'topic-disk') THEN
            CASE WHEN metric IS NULL THEN 'quarantine'
                WHEN metric = 'net' THEN 'net'
                ELSE 'disk' END
        ELSE 'unread' END AS destination,
    count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM messages
GROUP BY topic, metric, destination
