-- The wide sample file as parsed rows of one metric each.
-- uses: wide_cells as landed_cells, samples
SELECT * FROM samples
