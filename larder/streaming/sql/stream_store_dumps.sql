-- uses: dump_fields
SELECT
    line_id, dumped_at,
    try_cast(string_split(n[1], '.')[1] AS BIGINT) AS store_id,
    left(fields[2], 100) AS store_name,
    left(fields[3], 300) AS address_city_name,
    left(fields[4], 2) AS address_state_prov_code,
    left(fields[5], 100) AS msa_code,
    left(fields[6], 100) AS seg_value_name,
    try_cast(n[7] AS DECIMAL(38, 2)) AS parking_space_qty,
    try_cast(string_split(n[8], '.')[1] AS INTEGER) AS sales_area_size_num,
    try_cast(n[9] AS DECIMAL(38, 2)) AS avg_weekly_baskets
FROM (
    SELECT *, list_transform(fields, lambda t: if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'), t, NULL)) AS n
    FROM dump_fields
    WHERE kind = 'store'
)
