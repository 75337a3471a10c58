-- uses: samples, cpu_mem_pairs, cpu_mem_grid, cpu_mem_report, net_disk_report
WITH figures AS (
    SELECT 'cpu_mem' AS report, min(ts_sec) AS min_ts, max(ts_sec) AS max_ts,
        (SELECT min(win_start) FROM cpu_mem_grid) AS first_start,
        (SELECT max(win_start) FROM cpu_mem_grid) AS last_start,
        (SELECT count(*) FROM cpu_mem_grid) AS windows,
        count(DISTINCT server_id) AS servers,
        (SELECT count(*) FROM cpu_mem_report) AS report_rows
    FROM cpu_mem_pairs
    UNION ALL
    SELECT 'net_disk', min(ts_sec), max(ts_sec),
        (SELECT min(win_start) FROM net_disk_report),
        (SELECT max(win_start) FROM net_disk_report),
        (SELECT count(DISTINCT win_start) FROM net_disk_report),
        count(DISTINCT [server_id]),
        (SELECT count(*) FROM net_disk_report)
    FROM samples
    WHERE metric IN ('net', 'disk')
)
SELECT * EXCLUDE (report_rows), servers * windows AS grid_rows, report_rows FROM figures
