WITH makers AS (
    SELECT DISTINCT ON (upc) upc, category, manufacturer
    FROM source_products
    WHERE category IS NOT NULL AND manufacturer IS NOT NULL
    ORDER BY upc, category, manufacturer
), by_store AS (
    SELECT
        date_trunc('month', execution_date)::DATE AS month_start, category, manufacturer, store_num,
        sum(spend) AS spend
    FROM fact_history JOIN makers USING (upc)
    WHERE store_num IS NOT NULL AND spend > 0
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        sum(spend) OVER (PARTITION BY month_start, category, store_num) AS in_store,
        sum(spend) OVER (PARTITION BY month_start, category)::DOUBLE AS everywhere
    FROM by_store
)
SELECT
    month_start, category, manufacturer, sum(spend) AS spend, sum(spend) / max(everywhere) AS spend_share,
    count(*) AS stores, sum(in_store) / max(everywhere) AS weighted_distribution
FROM compared
GROUP BY ALL
