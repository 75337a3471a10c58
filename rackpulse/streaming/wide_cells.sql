-- The landed tables that publishing and consuming the wide sample file leads to.
SELECT metric, metric AS claimed_metric, server_id,
    '2025-03-09 ' || regexp_replace(ts, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g') AS time_text,
    CASE WHEN isfinite(value) THEN value::VARCHAR END AS value_text
FROM (
    SELECT ts, server_id,
        unnest(['cpu', 'mem', 'net', 'disk']) AS metric,
        unnest([cpu_pct, mem_pct, net_in, disk_io]) AS value
    FROM wide_samples
)
