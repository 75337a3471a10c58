-- uses: net_disk_report
WITH RECURSIVE alerting AS (
    SELECT server_id, win_start, count(*) OVER (PARTITION BY server_id) AS alert_windows
    FROM net_disk_report
    WHERE alert IS NOT NULL
), linked AS (
    SELECT a.server_id, b.server_id AS peer, a.alert_windows
    FROM alerting a JOIN alerting b USING (win_start)
    GROUP BY a.server_id, b.server_id, a.alert_windows, b.alert_windows
    HAVING 4 * count(*) >= a.alert_windows + b.alert_windows - count(*)
), reachable AS (
    SELECT server_id, peer FROM linked
    UNION
    SELECT reachable.server_id, linked.peer
    FROM reachable JOIN linked ON linked.server_id = reachable.peer
)
SELECT *
FROM (SELECT server_id, alert_windows, count(*) - 1 AS links FROM linked GROUP BY ALL)
JOIN (SELECT server_id, min(peer) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL)
    USING (server_id)
