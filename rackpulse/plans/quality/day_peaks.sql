-- The network and disk peaks of the day's landed rows, in the sample file's windows.
-- uses: net_disk_end_to_end, day_cells as landed_cells, samples
WITH traffic AS (SELECT * FROM samples WHERE metric IN ('net', 'disk')),
grid AS (
    SELECT server_id, unnest((SELECT list(DISTINCT win_start) FROM net_disk_end_to_end)) AS win_start
    FROM (SELECT DISTINCT server_id FROM traffic)
), placed AS (
    SELECT *, floor(ts_sec / 10)::BIGINT * 10 - unnest([0, 10, 20]) AS win_start FROM traffic
)
SELECT server_id, win_start,
    max(value) FILTER (metric = 'net') AS max_net_in,
    max(value) FILTER (metric = 'disk') AS max_disk_io
FROM grid LEFT JOIN placed USING (server_id, win_start)
GROUP BY ALL
