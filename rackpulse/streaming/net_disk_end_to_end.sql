-- uses: wide_cells as landed_cells, net_disk_report
SELECT * FROM net_disk_report
