-- One row per table, server and time text, holding the greatest usable value.
-- uses: samples
SELECT metric, server_id, time_text, ts_sec, max(value) AS value FROM samples GROUP BY ALL
