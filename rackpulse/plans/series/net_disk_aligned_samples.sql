-- uses: collapsed_samples
SELECT server_id, ts_sec, net.value AS net_in, disk.value AS disk_io
FROM (FROM collapsed_samples WHERE metric = 'net') net
FULL JOIN (FROM collapsed_samples WHERE metric = 'disk') disk USING (server_id, ts_sec)
