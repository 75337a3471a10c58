-- uses: cpu_mem_pairs
SELECT server_id, ts_sec, count(*) AS pairs,
    avg(cpu_pct::DOUBLE) AS cpu_pct, avg(mem_pct::DOUBLE) AS mem_pct
FROM cpu_mem_pairs
GROUP BY ALL
