-- uses: net_disk_report
SELECT * FROM net_disk_report ORDER BY server_id NULLS FIRST, win_start LIMIT 10
