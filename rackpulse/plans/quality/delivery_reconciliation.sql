-- uses: wide_sample_values, samples
WITH sides AS (
    SELECT metric, server_id, ts_sec, 1 AS s, 0 AS l FROM wide_sample_values
    UNION ALL SELECT metric, server_id, ts_sec, 0, 1 FROM samples WHERE time_text LIKE '2025-03-09%'
), seconds AS (
    SELECT metric, server_id, ts_sec, sum(s) AS s, sum(l) AS l
    FROM sides
    WHERE server_id IS NOT NULL AND ts_sec IS NOT NULL
    GROUP BY ALL
)
SELECT metric, server_id, sum(s)::BIGINT AS sent, sum(l)::BIGINT AS landed,
    sum(greatest(s - l, 0))::BIGINT AS lost, sum(greatest(l - s, 0))::BIGINT AS surplus
FROM seconds
GROUP BY ALL
