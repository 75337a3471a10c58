-- The four landed tables, stacked and not yet parsed.
SELECT 'cpu' AS metric, 'cpu' AS claimed_metric, server_id, ts AS time_text, cpu_pct AS value_text
FROM cpu_samples
UNION ALL SELECT 'mem', 'mem', server_id, ts, mem_pct FROM mem_samples
UNION ALL SELECT 'net', metric, server_id, "timestamp", value FROM net_samples
UNION ALL SELECT 'disk', metric, server_id, "timestamp", value FROM disk_samples
