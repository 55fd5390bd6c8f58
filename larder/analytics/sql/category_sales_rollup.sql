WITH places AS (
    SELECT DISTINCT ON (upc) upc, category, sub_category
    FROM source_products
    ORDER BY upc, category NULLS LAST, sub_category NULLS LAST
)
SELECT
    (3 - grouping(execution_date) - grouping(category) - grouping(sub_category))::INTEGER AS level,
    execution_date, category, sub_category,
    count(*) AS fact_rows, count(DISTINCT upc) AS products, count(DISTINCT store_num) AS stores,
    coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(visits), 0)::BIGINT AS visits,
    coalesce(sum(spend), 0) AS spend
FROM fact_history LEFT JOIN places USING (upc)
GROUP BY ROLLUP (execution_date, category, sub_category)
