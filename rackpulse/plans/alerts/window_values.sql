-- Every reported value of both reports.
-- uses: report_windows
SELECT *
FROM (
    SELECT unnest(metrics) AS metric, server_id, win_start, unnest(loads) AS value
    FROM report_windows
)
WHERE value IS NOT NULL
