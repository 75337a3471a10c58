-- uses: report_windows
SELECT report, server_id, min(win_start) AS episode_start, max(win_start) + 10 AS episode_end,
    count(*) AS windows, arg_min(alert, win_start) AS first_alert,
    arg_max(alert, win_start) AS last_alert, count(DISTINCT alert)::INT AS distinct_alerts
FROM (
    SELECT *, row_number() OVER (PARTITION BY report, server_id ORDER BY win_start) AS nth
    FROM report_windows
    WHERE alert IS NOT NULL
)
GROUP BY report, server_id, win_start - 10 * nth
