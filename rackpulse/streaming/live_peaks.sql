-- Unrounded peaks of the windows that hold a network or disk message.
-- uses: good_messages
SELECT server_id, win_start,
    coalesce(max(value) FILTER (metric = 'net'), 0) AS net,
    coalesce(max(value) FILTER (metric = 'disk'), 0) AS disk
FROM (
    SELECT *, floor(ts_sec / 10)::BIGINT * 10 - unnest([0, 10, 20]) AS win_start
    FROM good_messages
    WHERE metric IN ('net', 'disk')
)
GROUP BY ALL
