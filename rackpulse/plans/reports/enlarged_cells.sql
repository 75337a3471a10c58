-- The landed tables after the network and disk consumer has landed the retained messages.
-- uses: landed_cells as earlier_cells, ingest_net_disk_stream
SELECT * FROM earlier_cells
UNION ALL SELECT target, metric, server_id, "timestamp", value::VARCHAR FROM ingest_net_disk_stream
