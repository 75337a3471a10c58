-- uses: good_messages
WITH records AS (
    SELECT DISTINCT topic, partition_id, msg_offset, metric, server_id,
        appended_sec - ts_sec AS delay
    FROM good_messages
)
SELECT metric, wait_seconds, count(*) AS messages,
    count(*) FILTER (delay > wait_seconds) AS late_messages,
    avg((delay > wait_seconds)::INT) AS late_share,
    count(DISTINCT server_id) FILTER (delay > wait_seconds) AS late_servers,
    max(delay) AS max_delay
FROM (SELECT *, unnest([5, 10, 30, 60, 300, 900, 3600]) AS wait_seconds FROM records)
GROUP BY ALL
