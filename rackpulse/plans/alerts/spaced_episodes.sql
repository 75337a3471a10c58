-- Episodes with their length and their relation to the server's earlier ones.
-- uses: alert_episodes
SELECT *, episode_end - episode_start AS duration,
    episode_start - lag(episode_end) OVER server AS quiet_seconds,
    count(*) OVER (server RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS recent_episodes
FROM alert_episodes
WINDOW server AS (PARTITION BY report, server_id ORDER BY episode_start)
