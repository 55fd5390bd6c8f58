-- uses: delivered_cells, delivered_records
WITH placed AS (
    SELECT execution_date, h.cells AS header, unnest(c.cells) AS cell_text, generate_subscripts(c.cells, 1) AS place
    FROM delivered_records r
    JOIN delivered_cells c USING (file_id, line_no)
    JOIN delivered_cells h ON h.file_id = r.file_id AND h.line_no = 2
    WHERE execution_date IS NOT NULL
)
SELECT
    execution_date,
    if(header[place] <> '' AND list_position(header, header[place]) = place, header[place], 'Unnamed: ' || (place - 1))
        AS column_name,
    cell_text,
    count(*) AS cells
FROM placed
WHERE cell_text <> ''
GROUP BY ALL
