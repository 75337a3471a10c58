-- Window means, rounded from their exact decimal expansion and labelled.
-- uses: cpu_mem_means
SELECT *,
    strftime(make_timestamp(win_start * 1000000), '%H:%M:%S') AS window_start,
    strftime(make_timestamp((win_start + 30) * 1000000), '%H:%M:%S') AS window_end,
    coalesce(try_cast(printf('%.70f', mean_cpu)[:-68] AS DECIMAL(18, 2))::DOUBLE, mean_cpu)::FLOAT
        AS avg_cpu,
    coalesce(try_cast(printf('%.70f', mean_mem)[:-68] AS DECIMAL(18, 2))::DOUBLE, mean_mem)::FLOAT
        AS avg_mem,
    CASE [avg_cpu::DOUBLE > 81.48, avg_mem::DOUBLE > 72.92]
        WHEN [true, true] THEN 'High CPU + Memory stress'
        WHEN [true, false] THEN 'CPU spike suspected'
        WHEN [false, true] THEN 'Memory saturation suspected'
        ELSE '' END AS alert
FROM cpu_mem_means
