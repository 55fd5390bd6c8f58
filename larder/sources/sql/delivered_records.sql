-- Every record with its twelve cells as `texts` and as typed columns, and the week that its label names.
-- uses: delivered_cells
WITH headers AS (
    SELECT
        file_id,
        list_transform(
            ['WEEK_END_DATE', 'STORE_NUM', 'UPC', 'UNITS', 'VISITS', 'HHS', 'SPEND', 'PRICE', 'BASE_PRICE',
                'FEATURE', 'DISPLAY', 'TPR_ONLY'],
            lambda name: list_position(cells, name)
        ) AS places
    FROM delivered_cells
    WHERE line_no = 2
), picked AS (
    SELECT
        r.*,
        coalesce(list_count(places) = 12, false) AS accepted,
        list_transform(places, lambda place: nullif(cells[place], '')) AS texts
    FROM delivered_cells r LEFT JOIN headers USING (file_id)
    WHERE line_no > 2
), checked AS (
    SELECT *, list_transform(texts, lambda t: if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'), t, NULL)) AS n
    FROM picked
), wednesdays AS (
    SELECT day::DATE AS execution_date, strftime(day, '%d-%b-%y') AS label
    FROM generate_series(DATE '2000-01-05', DATE '2099-12-31', INTERVAL 7 DAY) days (day)
)
SELECT
    file_id, line_no, arrived_at, line, accepted, texts,
    texts[1] AS week_end_date,
    try_cast(string_split(n[2], '.')[1] AS BIGINT) AS store_num,
    left(texts[3], 100) AS upc,
    try_cast(string_split(n[4], '.')[1] AS INTEGER) AS units,
    try_cast(string_split(n[5], '.')[1] AS INTEGER) AS visits,
    try_cast(string_split(n[6], '.')[1] AS INTEGER) AS hhs,
    try_cast(n[7] AS DECIMAL(38, 2)) AS spend,
    try_cast(n[8] AS DECIMAL(38, 2)) AS price,
    try_cast(n[9] AS DECIMAL(38, 2)) AS base_price,
    try_cast(string_split(n[10], '.')[1] AS INTEGER) AS feature,
    try_cast(string_split(n[11], '.')[1] AS INTEGER) AS display,
    try_cast(string_split(n[12], '.')[1] AS INTEGER) AS tpr_only,
    execution_date
FROM checked LEFT JOIN wednesdays ON label = if(accepted, texts[1], NULL)
