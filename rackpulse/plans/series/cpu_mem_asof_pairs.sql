-- uses: readings
SELECT cpu.server_id, cpu.ts_sec, cpu.value AS cpu_pct,
    if(cpu.ts_sec - mem.ts_sec <= 30, mem.ts_sec, NULL) AS mem_ts_sec,
    if(cpu.ts_sec - mem.ts_sec <= 30, mem.value, NULL) AS mem_pct
FROM (FROM readings WHERE metric = 'cpu') cpu
ASOF LEFT JOIN (FROM readings WHERE metric = 'mem') mem
    ON cpu.server_id = mem.server_id AND cpu.ts_sec >= mem.ts_sec
