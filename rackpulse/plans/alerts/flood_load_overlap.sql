-- uses: report_windows, alert_episodes
WITH floods AS (
    SELECT server_id, min(win_start) AS flood_start, max(win_start) + 10 AS flood_end
    FROM (
        SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY win_start) AS nth
        FROM report_windows
        WHERE alert IN ('Possible DDoS', 'Network flood + Disk thrash suspected')
    )
    GROUP BY server_id, win_start - 10 * nth
)
SELECT floods.*, count(episode_start) AS stress_episodes,
    coalesce(sum(least(flood_end, episode_end) - greatest(flood_start, episode_start))
        FILTER (episode_start IS NOT NULL), 0)::BIGINT AS overlap_seconds,
    min(episode_start - flood_start) AS stress_lag
FROM floods LEFT JOIN alert_episodes stress
    ON stress.report = 'cpu_mem' AND stress.server_id = floods.server_id
    AND episode_start < flood_end AND flood_start < episode_end
GROUP BY ALL
