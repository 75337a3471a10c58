-- uses: collapsed_samples
SELECT metric, server_id, ts_sec, time_text, value FROM collapsed_samples
