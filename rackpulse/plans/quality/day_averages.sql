-- The cpu and memory report of the day's landed rows, in the sample file's windows.
-- uses: wide_grid as cpu_mem_grid, day_cells as landed_cells, cpu_mem_report
SELECT * FROM cpu_mem_report
