-- uses: readings
SELECT metric, server_id, ts_sec, value, count(*) OVER baseline AS baseline_count,
    avg(value) OVER baseline AS baseline_mean, stddev_pop(value) OVER baseline AS baseline_std,
    (value - baseline_mean) / nullif(baseline_std, 0) AS z_score
FROM readings
WINDOW baseline AS (
    PARTITION BY metric, server_id ORDER BY ts_sec RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 20 AND min(value) OVER baseline < max(value) OVER baseline
    AND abs(z_score) > 4
