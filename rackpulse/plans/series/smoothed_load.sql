-- Each load as the weighted sum of the values so far. Weights are taken relative to a four-hour
-- period, and reach back through the period before it, beyond which they are below 1e-20.
-- uses: readings
WITH spaced AS (
    SELECT *, coalesce(ts_sec - lag(ts_sec) OVER series, 'inf'::DOUBLE) AS pause
    FROM readings
    WINDOW series AS (PARTITION BY metric, server_id ORDER BY ts_sec)
), placed AS (
    SELECT *, ts_sec - period AS t
    FROM (SELECT *, (floor(ts_sec / 14400) + unnest([0, 1])) * 14400 AS period FROM spaced)
)
SELECT metric, server_id, ts_sec, value,
    sum(value * (1 - exp(-pause / 60)) * exp(t / 60)) OVER so_far / exp(t / 60) AS load_1m,
    sum(value * (1 - exp(-pause / 300)) * exp(t / 300)) OVER so_far / exp(t / 300) AS load_5m
FROM placed
WINDOW so_far AS (PARTITION BY metric, server_id, period ORDER BY ts_sec)
QUALIFY t >= 0
