-- Unrounded means and peaks of the readings in each window.
-- uses: readings
SELECT server_id, win_start,
    avg(narrowed::DOUBLE) FILTER (metric = 'cpu' AND isfinite(narrowed)) AS mean_cpu,
    avg(narrowed::DOUBLE) FILTER (metric = 'mem' AND isfinite(narrowed)) AS mean_mem,
    max(value) FILTER (metric = 'net') AS max_net_in,
    max(value) FILTER (metric = 'disk') AS max_disk_io
FROM (
    SELECT *, try_cast(value AS FLOAT) AS narrowed,
        floor(ts_sec / 10)::BIGINT * 10 - unnest([0, 10, 20]) AS win_start
    FROM readings
)
GROUP BY ALL
