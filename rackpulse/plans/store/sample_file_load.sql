WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)]
        END AS cells
    FROM sample_file_lines
), body AS (
    SELECT *, first(line_text) OVER file AS header, first(cells) OVER file AS names
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY line_no > first(line_no) OVER file AND line_text <> ''
), checked AS (
    SELECT file_name, line_no,
        ['ts', 'server_id', 'cpu_pct', 'mem_pct', 'net_in', 'disk_io'] AS wanted,
        CASE WHEN list_sort([name FOR name IN names IF name IN wanted])
                IS DISTINCT FROM list_sort(wanted) THEN 'bad_header'
            WHEN line_text = header THEN 'repeated_header'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'bad_shape'
            ELSE 'ok' END AS status,
        if(status = 'ok', [nullif(cells[list_position(names, name)], '') FOR name IN wanted], NULL)
            AS texts
    FROM body
), typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END
        FOR cell IN texts] AS numbers
    FROM checked
)
SELECT file_name, line_no, status, texts[1] AS ts, texts[2] AS server_id,
    numbers[3] AS cpu_pct, numbers[4] AS mem_pct, numbers[5] AS net_in, numbers[6] AS disk_io
FROM typed
