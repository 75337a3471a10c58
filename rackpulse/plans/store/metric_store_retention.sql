-- uses: readings
SELECT metric, server_id, floor(ts_sec / resolution)::BIGINT * resolution AS bucket_start,
    resolution, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (
    SELECT *, if(ts_sec >= floor((max(ts_sec) OVER () - 600) / 60) * 60, 1, 60) AS resolution
    FROM readings
)
GROUP BY ALL
