-- Unrounded peaks of every server in every window, 0.0 where it has no value.
-- uses: sliding_max_dense
SELECT server_id, win_start, coalesce(max_net_in, 0) AS net, coalesce(max_disk_io, 0) AS disk
FROM sliding_max_dense
