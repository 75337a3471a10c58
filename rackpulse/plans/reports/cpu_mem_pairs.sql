-- Every pair of a cpu and a memory row of the same server and second, in 32-bit precision.
-- All pairs share one window grid; "period" lets other statements give each day its own.
-- uses: samples
WITH narrowed AS (
    SELECT metric, server_id, ts_sec,
        CASE WHEN isfinite(try_cast(value AS FLOAT)) THEN try_cast(value AS FLOAT) END AS value
    FROM samples
)
SELECT 0 AS period, server_id, ts_sec, cpu.value AS cpu_pct, mem.value AS mem_pct
FROM narrowed cpu JOIN narrowed mem USING (server_id, ts_sec)
WHERE cpu.metric = 'cpu' AND mem.metric = 'mem'
