-- uses: net_disk_report
SELECT DISTINCT win_start, window_start, window_end FROM net_disk_report
