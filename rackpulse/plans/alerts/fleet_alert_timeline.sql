-- uses: report_windows
SELECT now.report, now.win_start, now.alert, count(*) AS servers_alerting,
    count(*) FILTER (earlier.alert IS DISTINCT FROM now.alert) AS servers_new,
    (sum(count(*)) OVER (PARTITION BY now.report, now.win_start))::BIGINT AS servers_total,
    servers_alerting / servers_total AS share
FROM report_windows now LEFT JOIN report_windows earlier
    ON earlier.report = now.report AND earlier.server_id = now.server_id
    AND earlier.win_start = now.win_start - 10
GROUP BY now.report, now.win_start, now.alert
QUALIFY now.alert IS NOT NULL
