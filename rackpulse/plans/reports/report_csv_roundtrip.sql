-- uses: cpu_mem_report
SELECT * EXCLUDE (win_start) FROM cpu_mem_report
