-- uses: live_peaks as net_disk_peaks, net_disk_report
SELECT server_id, win_start, max_net_in, max_disk_io, alert FROM net_disk_report
