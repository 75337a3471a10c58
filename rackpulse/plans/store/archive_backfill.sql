-- uses: archived_cells as landed_cells, metric_store_build
SELECT * EXCLUDE (copies) FROM metric_store_build
