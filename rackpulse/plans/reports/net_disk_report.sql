-- uses: net_disk_peaks
SELECT server_id, win_start,
    strftime(make_timestamp(win_start * 1000000), '%H:%M:%S') AS window_start,
    strftime(make_timestamp((win_start + 30) * 1000000), '%H:%M:%S') AS window_end,
    coalesce(round(try_cast(net::VARCHAR AS DECIMAL(38, 22)), 2)::DOUBLE, net) AS max_net_in,
    coalesce(round(try_cast(disk::VARCHAR AS DECIMAL(38, 22)), 2)::DOUBLE, disk) AS max_disk_io,
    CASE [net > 4776.43, disk > 4881.54]
        WHEN [true, true] THEN 'Network flood + Disk thrash suspected'
        WHEN [true, false] THEN 'Possible DDoS'
        WHEN [false, true] THEN 'Disk thrash suspected' END AS alert
FROM net_disk_peaks
