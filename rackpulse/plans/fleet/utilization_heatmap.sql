-- uses: readings
SELECT metric, bucket_start, band, count(*) AS readings, count(DISTINCT server_id) AS servers,
    count(*) / sum(count(*)) OVER (PARTITION BY metric, bucket_start) AS share
FROM (
    SELECT *, floor(ts_sec / 300)::BIGINT * 300 AS bucket_start,
        if(value BETWEEN 0 AND 100, least(floor(value / 10) * 10, 90), -1)::INT AS band
    FROM readings
    WHERE metric IN ('cpu', 'mem')
)
GROUP BY metric, bucket_start, band
