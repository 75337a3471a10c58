-- uses: good_messages, thresholds
WITH fresh AS (
    SELECT metric, server_id, ts_sec, max(value) AS value, bool_or(value > threshold) AS above
    FROM good_messages JOIN thresholds USING (metric)
    WHERE appended_sec - ts_sec <= 60
    GROUP BY ALL
), settled AS (
    SELECT * FROM fresh
    WINDOW series AS (PARTITION BY metric, server_id ORDER BY ts_sec)
    QUALIFY above = lag(above, 1) OVER series AND above = lag(above, 2) OVER series
)
SELECT metric, server_id, ts_sec, if(above, 'fired', 'resolved') AS notice, value
FROM settled
QUALIFY above <> lag(above, 1, false) OVER (PARTITION BY metric, server_id ORDER BY ts_sec)
