-- uses: enlarged_report, net_disk_report
SELECT changed.*, if(old.win_start IS NULL, 'inserted', 'updated') AS action
FROM (FROM enlarged_report EXCEPT FROM net_disk_report) changed
LEFT JOIN net_disk_report old
    ON changed.server_id IS NOT DISTINCT FROM old.server_id AND changed.win_start = old.win_start
