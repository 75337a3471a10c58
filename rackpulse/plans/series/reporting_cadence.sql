-- uses: readings
WITH pauses AS (
    SELECT *, lead(ts_sec) OVER (PARTITION BY metric, server_id ORDER BY ts_sec) - ts_sec AS pause
    FROM readings
    QUALIFY pause IS NOT NULL
), usual AS (
    SELECT metric, server_id, pause AS usual_seconds
    FROM pauses
    GROUP BY metric, server_id, pause
    QUALIFY row_number() OVER (PARTITION BY metric, server_id ORDER BY count(*) DESC, pause) = 1
)
SELECT metric, server_id, usual_seconds, count(*) AS intervals,
    avg((pause = usual_seconds)::INT) AS usual_share,
    sum(greatest(pause // usual_seconds - 1, 0))::BIGINT AS missed_readings
FROM pauses JOIN usual USING (metric, server_id)
GROUP BY ALL
