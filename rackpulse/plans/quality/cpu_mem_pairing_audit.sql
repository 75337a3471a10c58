-- uses: samples
SELECT server_id, sum(n)::BIGINT AS cpu_rows, sum(m)::BIGINT AS mem_rows,
    sum(if(m = 0, n, 0))::BIGINT AS cpu_unpaired, sum(if(n = 0, m, 0))::BIGINT AS mem_unpaired,
    count(*) FILTER (n * m > 0) AS paired_seconds, sum(n * m)::BIGINT AS pairs
FROM (
    SELECT server_id, ts_sec,
        count(*) FILTER (metric = 'cpu') AS n, count(*) FILTER (metric = 'mem') AS m
    FROM samples
    WHERE metric IN ('cpu', 'mem') AND server_id IS NOT NULL AND ts_sec IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
