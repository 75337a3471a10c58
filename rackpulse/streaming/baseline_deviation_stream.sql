-- uses: good_messages, wide_cells
WITH baselines AS (
    SELECT metric, server_id, avg(value_text::DOUBLE) AS mean, stddev_pop(value_text::DOUBLE) AS std
    FROM wide_cells
    GROUP BY ALL
    HAVING count(value_text) >= 20 AND count(DISTINCT value_text::DOUBLE) > 1
)
SELECT DISTINCT topic, partition_id, msg_offset, metric, server_id, ts_sec, value,
    (value - mean) / std AS z_score
FROM good_messages JOIN baselines USING (metric, server_id)
WHERE abs(z_score) > 4
