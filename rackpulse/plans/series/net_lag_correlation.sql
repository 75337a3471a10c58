-- uses: readings
WITH buckets AS (
    SELECT metric, server_id, floor(ts_sec / 10) * 10 AS bucket, max(value) AS value
    FROM readings
    GROUP BY ALL
), traffic AS (
    SELECT *, unnest([0, 10, 20, 30, 40, 50, 60]) AS lag_seconds FROM buckets WHERE metric = 'net'
)
SELECT later.server_id, later.metric, lag_seconds, count(*) AS pairs,
    if(count(DISTINCT traffic.value) > 1 AND count(DISTINCT later.value) > 1,
        corr(traffic.value, later.value), NULL) AS correlation
FROM traffic JOIN buckets later
    ON later.server_id = traffic.server_id AND later.bucket = traffic.bucket + lag_seconds
WHERE later.metric <> 'net'
GROUP BY ALL
HAVING count(*) >= 10
