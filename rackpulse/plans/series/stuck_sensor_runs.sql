-- uses: readings
SELECT metric, server_id, min(ts_sec) AS run_start, max(ts_sec) AS run_end, count(*) AS readings,
    value
FROM (
    SELECT *, row_number() OVER (PARTITION BY metric, server_id ORDER BY ts_sec)
        - row_number() OVER (PARTITION BY metric, server_id, value ORDER BY ts_sec) AS run
    FROM readings
)
GROUP BY metric, server_id, value, run
HAVING count(*) >= 10
