-- uses: readings, thresholds
WITH followed AS (
    SELECT *, lead(ts_sec, 1, ts_sec) OVER (PARTITION BY metric, server_id ORDER BY ts_sec) AS until
    FROM readings
), seconds AS (
    SELECT *, unnest(range(ts_sec, least(until, ts_sec + 30))) AS held_at FROM followed
)
SELECT metric, server_id, floor(held_at / 3600)::BIGINT * 3600 AS hour_start,
    count(*) AS covered_seconds, avg(value) AS weighted_mean,
    count(*) FILTER (value > threshold) AS seconds_above
FROM seconds JOIN thresholds USING (metric)
GROUP BY ALL
