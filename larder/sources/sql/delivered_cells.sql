-- The cells of every header and record line.
SELECT
    *,
    list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda cell: if(
            starts_with(cell, '"'),
            replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"?', ''),
            cell
        )
    ) AS cells
FROM transaction_lines
WHERE line_no = 2 OR (line_no > 2 AND line <> '')
