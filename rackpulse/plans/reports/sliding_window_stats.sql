-- uses: readings
SELECT metric, server_id, win_start, win_start + 300 AS win_end, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    if(min(value) = max(value), 0, stddev_pop(value)) AS std_value
FROM (
    SELECT *, floor(ts_sec / 120)::BIGINT * 120 - unnest([0, 120, 240]) AS win_start FROM readings
)
WHERE ts_sec < win_start + 300
GROUP BY metric, server_id, win_start
