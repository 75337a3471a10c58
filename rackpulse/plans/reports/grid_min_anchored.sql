-- uses: cpu_mem_grid
SELECT win_start,
    strftime(make_timestamp(win_start * 1000000), '%H:%M:%S') AS window_start,
    strftime(make_timestamp((win_start + 30) * 1000000), '%H:%M:%S') AS window_end
FROM cpu_mem_grid
