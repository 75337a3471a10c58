-- uses: report_windows
SELECT report, server_id, day, label AS alert, count(*) AS windows,
    count(*) / sum(count(*)) OVER (PARTITION BY report, server_id, day) AS share,
    min(win_start) AS first_start, max(win_start) AS last_start
FROM (
    SELECT *, make_timestamp(win_start * 1000000)::DATE AS day, coalesce(alert, 'none') AS label
    FROM report_windows
)
GROUP BY report, server_id, day, label
