-- The landed tables less the rows of other days than the sample file's.
-- uses: samples as all_samples
SELECT metric, claimed_metric, server_id, time_text, value_text
FROM all_samples
WHERE ts_sec IS NULL OR time_text LIKE '2025-03-09 %'
