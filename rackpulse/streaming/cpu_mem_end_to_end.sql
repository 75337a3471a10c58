-- uses: wide_cells as landed_cells, cpu_mem_report
SELECT * FROM cpu_mem_report
