-- uses: delivered_cells
WITH files AS (
    SELECT file_id, coalesce(cells, []) AS header
    FROM (SELECT DISTINCT file_id FROM transaction_lines)
    LEFT JOIN (SELECT * FROM delivered_cells WHERE line_no = 2) USING (file_id)
), contents AS (
    SELECT
        file_id, header, count(line) AS records, count(*) FILTER (len(cells) <> len(header)) AS ragged_records,
        list(line ORDER BY line) AS content
    FROM files LEFT JOIN (SELECT * FROM delivered_cells WHERE line_no > 2) USING (file_id)
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        min(file_id) OVER (PARTITION BY content) AS original,
        list_filter(
            ['WEEK_END_DATE', 'STORE_NUM', 'UPC', 'UNITS', 'VISITS', 'HHS', 'SPEND', 'PRICE', 'BASE_PRICE',
                'FEATURE', 'DISPLAY', 'TPR_ONLY'],
            lambda name: NOT list_contains(header, name)
        ) AS missing
    FROM contents
)
SELECT
    file_id, records, ragged_records,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing) = 0 AS accepted,
    if(records > 0 AND original < file_id, original, NULL) AS copy_of
FROM compared
