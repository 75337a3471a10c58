-- uses: readings
WITH ticks AS (
    SELECT metric, server_id,
        unnest(generate_series(ceil(min(ts_sec) / 10)::BIGINT * 10, max(ts_sec), 10)) AS tick
    FROM readings
    GROUP BY metric, server_id
)
SELECT t.metric, t.server_id, tick, if(tick - ts_sec <= 30, r.value, NULL) AS value,
    tick - ts_sec AS age_seconds
FROM ticks t
ASOF JOIN readings r ON t.metric = r.metric AND t.server_id = r.server_id AND tick >= ts_sec
