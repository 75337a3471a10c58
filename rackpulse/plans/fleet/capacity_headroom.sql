-- uses: readings, thresholds
WITH levels AS (
    SELECT server_id, metric, count(*) AS readings,
        list(value ORDER BY value)[(50 * count(*) + 99) // 100] AS p50,
        list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS p95,
        max(value) AS peak, p95 / threshold AS load_ratio
    FROM readings JOIN thresholds USING (metric)
    GROUP BY server_id, metric, threshold
)
SELECT *,
    row_number() OVER (PARTITION BY server_id ORDER BY load_ratio DESC, metric) = 1
        AS is_bottleneck,
    max(load_ratio) OVER (PARTITION BY server_id) < 0.3 AS is_idle
FROM levels
