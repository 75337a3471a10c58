-- uses: spaced_episodes
SELECT report, server_id, episode_start, recent_episodes, quiet_seconds
FROM spaced_episodes
WHERE recent_episodes >= 3
