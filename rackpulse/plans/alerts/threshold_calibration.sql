-- uses: window_values, thresholds
WITH ranked AS (
    SELECT metric, value, count(*) OVER (PARTITION BY metric) AS windows,
        rank() OVER (PARTITION BY metric ORDER BY value DESC) - 1 AS above,
        count(*) FILTER (value > threshold) OVER (PARTITION BY metric) AS current_above
    FROM window_values JOIN thresholds USING (metric)
)
SELECT metric, alert_percent, windows, min(value) AS threshold, max(above) AS windows_above,
    current_above
FROM (SELECT *, unnest([1, 5, 10]) AS alert_percent FROM ranked)
WHERE above * 100 <= alert_percent * windows
GROUP BY ALL
