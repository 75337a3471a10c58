-- uses: samples, thresholds
SELECT metric, server_id, ts_sec, count(value) AS copies, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value,
    count(DISTINCT value > threshold) = 2 AS straddles_threshold
FROM samples JOIN thresholds USING (metric)
WHERE server_id IS NOT NULL AND ts_sec IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
