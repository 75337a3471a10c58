-- Each step yields both sides of a cut; the later side stands for the cut itself.
-- uses: cpu_minutes
WITH RECURSIVE segments AS (
    SELECT server_id, min(minute_start) AS low, max(minute_start) AS high, NULL::BIGINT AS shift_at,
        0 AS depth, NULL::DOUBLE AS mean_before, NULL::DOUBLE AS mean_after
    FROM cpu_minutes
    GROUP BY server_id
    UNION ALL
    SELECT server_id, unnest([low, minute_start]), unnest([minute_start - 1, high]), minute_start,
        depth + 1, earlier_mean, later_mean
    FROM (
        SELECT *
        FROM (
            SELECT *, avg(level) OVER earlier AS earlier_mean, avg(level) OVER later AS later_mean,
                var_pop(level) OVER earlier * count(*) OVER earlier
                    + var_pop(level) OVER later * count(*) OVER later AS misfit
            FROM segments JOIN cpu_minutes USING (server_id)
            WHERE minute_start BETWEEN low AND high
            WINDOW segment AS (PARTITION BY server_id, low ORDER BY minute_start),
                earlier AS (segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                later AS (segment ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            QUALIFY count(*) OVER earlier >= 5 AND count(*) OVER later >= 5
        )
        QUALIFY row_number() OVER (
            PARTITION BY server_id, low ORDER BY round(misfit, 7), minute_start) = 1
    )
    WHERE abs(later_mean - earlier_mean) > 10
)
SELECT server_id, shift_at, depth, mean_before, mean_after FROM segments WHERE low = shift_at
