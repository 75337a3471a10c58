-- uses: readings
WITH present AS (
    SELECT server_id, floor(ts_sec / 30)::BIGINT * 30 AS slot, count(DISTINCT metric) AS metrics
    FROM readings
    GROUP BY ALL
), expected AS (
    SELECT server_id, unnest(generate_series(
        (SELECT min(slot) FROM present), (SELECT max(slot) FROM present), 30)) AS slot
    FROM (SELECT DISTINCT server_id FROM present)
)
SELECT server_id, make_timestamp(slot * 1000000)::DATE AS day, count(*) AS slots,
    count(metrics) AS reporting_slots, count(*) FILTER (metrics = 4) AS complete_slots,
    count(metrics) / count(*) AS availability
FROM expected LEFT JOIN present USING (server_id, slot)
GROUP BY ALL
