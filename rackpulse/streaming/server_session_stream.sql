-- uses: good_messages
WITH steps AS (
    SELECT *, ts_sec - lag(ts_sec) OVER (PARTITION BY server_id ORDER BY ts_sec) AS silence
    FROM good_messages
), numbered AS (
    SELECT *, count(*) FILTER (silence > 30) OVER (PARTITION BY server_id ORDER BY ts_sec) AS nth
    FROM steps
)
SELECT server_id, min(ts_sec) AS session_start, max(ts_sec) AS session_end, count(*) AS messages
FROM numbered
GROUP BY server_id, nth
