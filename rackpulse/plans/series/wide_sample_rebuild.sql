-- uses: readings
SELECT server_id, ts_sec,
    max(value) FILTER (metric = 'cpu') AS cpu_pct, max(value) FILTER (metric = 'mem') AS mem_pct,
    max(value) FILTER (metric = 'net') AS net_in, max(value) FILTER (metric = 'disk') AS disk_io,
    count(*)::INT AS metrics_present
FROM readings
GROUP BY ALL
