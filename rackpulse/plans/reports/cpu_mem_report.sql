-- uses: cpu_mem_windows
SELECT server_id, win_start, window_start, window_end, avg_cpu, avg_mem, alert FROM cpu_mem_windows
