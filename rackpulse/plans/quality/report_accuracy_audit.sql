-- uses: cpu_mem_end_to_end, net_disk_end_to_end, day_averages
-- uses: day_peaks as sliding_max_dense, net_disk_report
WITH expected AS (
    SELECT 'cpu_mem' AS report, server_id, win_start, nullif(alert, '') AS alert,
        [avg_cpu, avg_mem]::DOUBLE[] AS shown
    FROM cpu_mem_end_to_end
    UNION ALL
    SELECT 'net_disk', server_id, win_start, alert, [max_net_in, max_disk_io] FROM net_disk_end_to_end
), actual AS (
    SELECT 'cpu_mem' AS report, server_id, win_start, nullif(alert, '') AS alert,
        [avg_cpu, avg_mem]::DOUBLE[] AS shown
    FROM day_averages
    UNION ALL
    SELECT 'net_disk', server_id, win_start, alert, [max_net_in, max_disk_io] FROM net_disk_report
)
SELECT report, server_id, win_start,
    CASE WHEN expected.alert IS NOT NULL AND actual.alert IS NULL THEN 'missed_alert'
        WHEN expected.alert IS NULL AND actual.alert IS NOT NULL THEN 'false_alert'
        WHEN expected.alert != actual.alert THEN 'other_alert'
        WHEN actual.shown IS NULL THEN 'missing_row'
        WHEN expected.shown IS NULL THEN 'extra_row'
        WHEN expected.shown IS DISTINCT FROM actual.shown THEN 'other_value' END AS finding,
    if(expected.shown IS NULL, NULL, coalesce(expected.alert, 'none')) AS expected_alert,
    if(actual.shown IS NULL, NULL, coalesce(actual.alert, 'none')) AS actual_alert
FROM expected FULL JOIN actual USING (report, server_id, win_start)
WHERE server_id IS NOT NULL AND finding IS NOT NULL
