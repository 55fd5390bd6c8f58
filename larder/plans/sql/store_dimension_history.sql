-- uses: dump_fields
WITH dumps AS (
    SELECT dumped_at, row_number() OVER (ORDER BY dumped_at) AS dump_no
    FROM (SELECT DISTINCT dumped_at FROM store_dump_lines)
), stores AS (
    SELECT try_cast(fields[1] AS BIGINT) AS store_id, dumped_at, dump_no, list_resize(fields, 6)[2:6] AS texts
    FROM dump_fields JOIN dumps USING (dumped_at)
    WHERE kind = 'store' AND regexp_full_match(fields[1], '[0-9]+') AND store_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dumped_at, store_id)
), runs AS (
    SELECT store_id, texts, min(dumped_at) AS valid_from, max(dump_no) AS last_no
    FROM (
        SELECT *, dump_no - row_number() OVER (PARTITION BY store_id, texts ORDER BY dump_no) AS run
        FROM stores
    )
    GROUP BY store_id, texts, run
)
SELECT
    store_id, valid_from, dumped_at AS valid_to, dumped_at IS NULL AS is_current,
    texts[1] AS store_name, texts[2] AS address_city_name, texts[3] AS address_state_prov_code,
    texts[4] AS msa_code, texts[5] AS seg_value_name
FROM runs LEFT JOIN dumps ON dump_no = last_no + 1
