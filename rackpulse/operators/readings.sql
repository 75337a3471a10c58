-- The greatest usable value per metric, server and second.
-- uses: samples
SELECT metric, server_id, ts_sec, max(value) AS value, count(*) AS copies
FROM samples
WHERE server_id IS NOT NULL AND ts_sec IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
