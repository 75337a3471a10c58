-- uses: samples
SELECT metric, server_id, count(*) AS total_rows,
    count(*) - count(ts_sec) AS bad_times,
    count(*) - count(value_text) AS missing_values,
    count(value_text) - count(value) AS bad_values,
    count(*) FILTER (value < 0 OR metric IN ('cpu', 'mem') AND value > 100) AS out_of_range,
    count(*) FILTER (claimed_metric IS DISTINCT FROM metric) AS stray_metrics,
    count(*) - count(DISTINCT [time_text]) AS repeats
FROM samples
GROUP BY ALL
