-- uses: spaced_episodes
SELECT report, server_id, count(*) AS episodes, sum(duration)::BIGINT AS total_seconds,
    avg(duration) AS mean_seconds, median(duration) AS median_seconds,
    max(duration) AS max_seconds, avg(quiet_seconds) AS mean_quiet_seconds
FROM spaced_episodes
GROUP BY ALL
