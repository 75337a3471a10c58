-- The pairs, with a window grid for each day.
-- uses: cpu_mem_pairs
SELECT * REPLACE (floor(ts_sec / 86400)::BIGINT AS period) FROM cpu_mem_pairs
