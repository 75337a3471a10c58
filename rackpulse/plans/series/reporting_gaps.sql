-- uses: readings
SELECT metric, server_id, ts_sec AS gap_start, coalesce(following, latest) AS gap_end,
    gap_end - gap_start AS gap_seconds, following IS NULL AS ongoing
FROM (
    SELECT *, lead(ts_sec) OVER (PARTITION BY metric, server_id ORDER BY ts_sec) AS following,
        max(ts_sec) OVER (PARTITION BY metric) AS latest
    FROM readings
)
WHERE gap_seconds > 30
