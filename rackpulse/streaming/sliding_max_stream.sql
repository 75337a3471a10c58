-- The last word of the feed on every window is the window's final state.
-- uses: net_disk_alert_stream
SELECT * FROM net_disk_alert_stream
