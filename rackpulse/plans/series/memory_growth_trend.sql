-- uses: readings
WITH timed AS (
    SELECT *, floor(ts_sec / 3600)::BIGINT * 3600 AS hour_start, ts_sec - hour_start AS elapsed
    FROM readings
    WHERE metric = 'mem'
)
SELECT server_id, hour_start, count(*) AS readings,
    if(min(value) = max(value), 0, regr_slope(value, elapsed) * 3600) AS slope_per_hour,
    regr_intercept(value, elapsed) + regr_slope(value, elapsed) * max(elapsed) AS fitted_last,
    if(slope_per_hour > 1, greatest((100 - fitted_last) / slope_per_hour, 0), NULL) AS hours_to_full
FROM timed
GROUP BY server_id, hour_start
HAVING count(*) >= 10
