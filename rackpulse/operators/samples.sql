-- Landed rows with their time and value parsed, each null where it is unusable.
-- uses: landed_cells
SELECT *,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND time_text >= '0001'
        THEN epoch(try_cast(time_text AS TIMESTAMP))::BIGINT END AS ts_sec,
    CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value_text AS DOUBLE))
        THEN try_cast(value_text AS DOUBLE) END AS value
FROM landed_cells
