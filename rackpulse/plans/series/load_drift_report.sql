-- uses: archive_backfill, metric_store_build
WITH sides AS (
    SELECT metric, server_id, value, value AS past, NULL::DOUBLE AS present FROM archive_backfill
    UNION ALL SELECT metric, server_id, value, NULL, value FROM metric_store_build
), gaps AS (
    SELECT *, abs(count(past) OVER up_to * count(present) OVER series
        - count(present) OVER up_to * count(past) OVER series) AS gap
    FROM sides
    WINDOW series AS (PARTITION BY metric, server_id),
        up_to AS (PARTITION BY metric, server_id ORDER BY value)
)
SELECT metric, server_id, count(past) AS past_readings, count(present) AS present_readings,
    median(past) AS past_median, median(present) AS present_median,
    max(gap) / nullif(past_readings * present_readings, 0) AS distance,
    CASE WHEN past_readings = 0 THEN 'new'
        WHEN present_readings = 0 THEN 'gone'
        WHEN least(past_readings, present_readings) < 20 THEN 'too_few'
        WHEN 4 * max(gap) > past_readings * present_readings THEN 'drifted'
        ELSE 'stable' END AS status
FROM gaps
GROUP BY metric, server_id
