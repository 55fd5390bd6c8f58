SELECT
    dimension, key_value, count(*) AS fact_rows, sum(spend) AS spend,
    min(execution_date) AS first_week, max(execution_date) AS last_week
FROM (
    SELECT 'product' AS dimension, upc AS key_value, spend, execution_date
    FROM fact_history ANTI JOIN source_products USING (upc)
    UNION ALL
    SELECT 'store', store_num::VARCHAR, spend, execution_date
    FROM fact_history ANTI JOIN source_stores ON store_num = store_id
)
WHERE key_value IS NOT NULL
GROUP BY ALL
