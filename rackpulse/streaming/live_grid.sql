-- Window starts at every multiple of 10 from which a pair can be reached.
-- uses: cpu_mem_pairs
SELECT DISTINCT period, floor(ts_sec / 10)::BIGINT * 10 - unnest([0, 10, 20]) AS win_start
FROM cpu_mem_pairs
