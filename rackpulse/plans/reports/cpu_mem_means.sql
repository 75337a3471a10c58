-- Unrounded means of the pairs in each window.
-- uses: cpu_mem_pairs, cpu_mem_grid
SELECT server_id, win_start, count(*) AS pairs,
    avg(cpu_pct::DOUBLE) AS mean_cpu, avg(mem_pct::DOUBLE) AS mean_mem
FROM (SELECT *, unnest(range(win_start, win_start + 30)) AS ts_sec FROM cpu_mem_grid)
JOIN cpu_mem_pairs USING (period, ts_sec)
GROUP BY ALL
