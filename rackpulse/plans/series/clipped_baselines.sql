-- uses: readings
WITH RECURSIVE clipping AS (
    SELECT metric, server_id, 0 AS rounds, value FROM readings
    UNION ALL
    SELECT metric, server_id, rounds + 1, value
    FROM (
        SELECT *, min(value) OVER series < max(value) OVER series
            AND abs(value - avg(value) OVER series) > 3.000000000003 * stddev_pop(value) OVER series
            AS is_far
        FROM clipping
        WINDOW series AS (PARTITION BY metric, server_id)
    )
    QUALIFY rounds < 20 AND bool_or(is_far) OVER (PARTITION BY metric, server_id) AND NOT is_far
)
SELECT metric, server_id, max(count(*)) OVER series AS readings, count(*) AS kept, rounds,
    avg(value) AS baseline_mean, if(min(value) = max(value), 0, stddev_pop(value)) AS baseline_std,
    baseline_mean + 3 * baseline_std AS upper_limit
FROM clipping
GROUP BY metric, server_id, rounds
WINDOW series AS (PARTITION BY metric, server_id)
QUALIFY rounds = max(rounds) OVER series
