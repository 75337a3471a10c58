-- The cpu and memory windows of the sample file.
-- uses: wide_cells as landed_cells, cpu_mem_grid
SELECT * FROM cpu_mem_grid
