-- uses: wide_cells
SELECT time_text AS "timestamp", server_id, metric, value_text::DOUBLE AS value FROM wide_cells
