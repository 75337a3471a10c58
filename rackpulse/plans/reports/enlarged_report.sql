-- The network and disk report over the enlarged tables.
-- uses: enlarged_cells as landed_cells, net_disk_report
SELECT * FROM net_disk_report
