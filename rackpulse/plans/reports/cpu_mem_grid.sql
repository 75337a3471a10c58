-- Window starts from the earliest paired second until just before the latest.
-- uses: cpu_mem_pairs
SELECT period, unnest(range(min(ts_sec), max(ts_sec), 10)) AS win_start
FROM cpu_mem_pairs
GROUP BY period
