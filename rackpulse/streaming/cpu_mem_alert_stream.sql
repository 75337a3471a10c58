-- uses: good_messages as samples, cpu_mem_pairs, live_grid as cpu_mem_grid, cpu_mem_windows
SELECT server_id, win_start, pairs, avg_cpu, avg_mem, alert FROM cpu_mem_windows
