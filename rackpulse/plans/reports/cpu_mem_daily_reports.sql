-- uses: daily_pairs as cpu_mem_pairs, cpu_mem_report
SELECT make_timestamp(win_start * 1000000)::DATE AS day, * FROM cpu_mem_report
