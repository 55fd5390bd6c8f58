-- The decoded fields of every product and store dump line.
SELECT
    kind, line_id, dumped_at,
    list_transform(string_split(line, chr(9)), lambda field: CASE WHEN field <> '\N' THEN array_to_string(
        list_transform(
            string_split(field, '\\'),
            lambda piece: replace(replace(replace(piece, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))
        ),
        '\'
    ) END) AS fields
FROM (
    SELECT 'product' AS kind, * FROM product_dump_lines
    UNION ALL
    SELECT 'store', * FROM store_dump_lines
)
