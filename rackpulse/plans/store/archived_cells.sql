-- The sound archived rows in the columns of the landed tables.
-- uses: sample_file_load
SELECT unnest(['cpu', 'mem', 'net', 'disk']) AS metric, server_id,
    file_name[:10] || ' '
        || regexp_replace(ts, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g') AS time_text,
    unnest([cpu_pct, mem_pct, net_in, disk_io])::VARCHAR AS value_text
FROM sample_file_load
WHERE status = 'ok'
