-- The rows of both reports for named servers; alert is null where there is none.
-- uses: samples, cpu_mem_report, net_disk_report
SELECT 'cpu_mem' AS report, server_id, win_start, nullif(alert, '') AS alert,
    ['cpu', 'mem'] AS metrics, [avg_cpu::DOUBLE, avg_mem::DOUBLE] AS loads
FROM cpu_mem_report
UNION ALL
SELECT 'net_disk', server_id, win_start, alert, ['net', 'disk'], [max_net_in, max_disk_io]
FROM net_disk_report
WHERE server_id IS NOT NULL
