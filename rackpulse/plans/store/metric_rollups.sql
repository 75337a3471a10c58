-- uses: readings
SELECT grain, epoch(date_trunc(grain, make_timestamp(ts_sec * 1000000)))::BIGINT AS bucket_start,
    metric, server_id, count(DISTINCT server_id) AS servers, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM readings)
GROUP BY grain, bucket_start, metric, ROLLUP (server_id)
