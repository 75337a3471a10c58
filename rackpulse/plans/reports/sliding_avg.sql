-- uses: cpu_mem_means
SELECT server_id, win_start, pairs, mean_cpu AS avg_cpu, mean_mem AS avg_mem FROM cpu_mem_means
