-- Each server's mean cpu reading per minute.
-- uses: readings
SELECT server_id, floor(ts_sec / 60)::BIGINT * 60 AS minute_start, avg(value) AS level
FROM readings
WHERE metric = 'cpu'
GROUP BY ALL
