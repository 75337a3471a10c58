-- uses: landed_cells
SELECT server_id, variant_rows, first(server_id) OVER spellings AS usual_id,
    first(variant_rows) OVER spellings AS usual_rows
FROM (SELECT server_id, count(*) AS variant_rows FROM landed_cells GROUP BY server_id)
WINDOW spellings AS (PARTITION BY lower(trim(server_id, ' ')) ORDER BY variant_rows DESC, server_id)
QUALIFY server_id <> usual_id
