-- uses: window_values
WITH candidates AS (
    SELECT metric,
        unnest(if(metric IN ('cpu', 'mem'), range(50, 96, 5), range(3000, 7501, 500)))::INT
            AS threshold
    FROM (SELECT unnest(['cpu', 'mem', 'net', 'disk']) AS metric)
), above AS (
    SELECT *, win_start - lag(win_start) OVER series IS DISTINCT FROM 10 AS is_onset
    FROM window_values JOIN candidates USING (metric)
    WHERE value > threshold
    WINDOW series AS (PARTITION BY metric, threshold, server_id ORDER BY win_start)
)
SELECT metric, threshold, count(value) AS windows, count(DISTINCT server_id) AS servers,
    count(*) FILTER (is_onset) AS onsets
FROM candidates LEFT JOIN above USING (metric, threshold)
GROUP BY ALL
