-- uses: health_means as cpu_mem_means, cpu_mem_windows
SELECT server_id, win_start, avg_cpu, avg_mem, max_net_in, max_disk_io, alert AS cpu_mem_alert,
    CASE [coalesce(max_net_in, 0) > 4776.43, coalesce(max_disk_io, 0) > 4881.54]
        WHEN [true, true] THEN 'Network flood + Disk thrash suspected'
        WHEN [true, false] THEN 'Possible DDoS'
        WHEN [false, true] THEN 'Disk thrash suspected' END AS net_disk_alert,
    alert <> '' AND net_disk_alert IS NOT NULL AS both_alerting
FROM cpu_mem_windows
