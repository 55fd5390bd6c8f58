WITH repeated AS (
    SELECT
        'product' AS dimension, upc AS key_value, count(*) AS dimension_rows, count(DISTINCT p) AS versions,
        (SELECT count(*) FROM fact_history f WHERE f.upc = p.upc) AS fact_rows
    FROM source_products p
    GROUP BY upc
    UNION ALL
    SELECT
        'store', store_id::VARCHAR, count(*), count(DISTINCT s),
        (SELECT count(*) FROM fact_history WHERE store_num = store_id)
    FROM source_stores s
    GROUP BY store_id
)
SELECT *, fact_rows * (dimension_rows - 1) AS surplus_rows
FROM repeated
WHERE key_value IS NOT NULL AND dimension_rows > 1
